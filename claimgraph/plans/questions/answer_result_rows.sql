WITH latest AS (
    SELECT max(reply_id) AS reply_id, question_id FROM $clean_replies
    SEMI JOIN questions USING (question_id)
    GROUP BY question_id
), results AS MATERIALIZED (
    SELECT min(question_id) AS result_id, count(*) AS n_questions,
           direction, term, predicate AS only_predicate, source AS only_source, max_rows
    FROM latest JOIN $parse_query_replies USING (reply_id)
    WHERE supported
    GROUP BY ALL
), hits AS MATERIALIZED (
    SELECT * FROM results JOIN $node_texts ON contains(text, term)
)
SELECT result_id, row_number() OVER (PARTITION BY result_id ORDER BY turn) AS row_no, n_questions,
       head_ontology_id, head_name, predicate, tail_ontology_id, tail_name, source, evidence
FROM hits JOIN $relation_ends USING (direction, ontology_id)
WHERE predicate = coalesce(only_predicate, predicate) AND source = coalesce(only_source, source)
QUALIFY max_rows IS NULL OR row_no <= max_rows
