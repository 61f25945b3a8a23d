WITH latest AS (
    SELECT * FROM model_replies
    QUALIFY row_number() OVER (PARTITION BY question_id, kind ORDER BY reply_id DESC) = 1
), asked AS MATERIALIZED (
    SELECT question_id, query_text, supported, direction, term, predicate AS only_predicate,
           source AS only_source, max_rows
    FROM $clean_replies JOIN $parse_query_replies USING (reply_id) SEMI JOIN latest USING (reply_id)
), hits AS MATERIALIZED (
    SELECT * FROM asked JOIN $node_texts ON contains(text, term)
), found AS (
    SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY turn) AS row_no,
           struct_pack(head_name, predicate, tail_name, source, evidence) AS entry
    FROM hits JOIN $relation_ends USING (direction, ontology_id)
    WHERE predicate = coalesce(only_predicate, predicate) AND source = coalesce(only_source, source)
    QUALIFY max_rows IS NULL OR row_no <= max_rows
), gathered AS (
    SELECT question_id, count(*) AS n, list(entry ORDER BY row_no) FILTER (row_no <= 20) AS entries
    FROM found
    GROUP BY question_id
)
SELECT question_id, question, query_text,
       CASE WHEN query_text IS NULL THEN 'no_query' WHEN supported THEN 'ok' ELSE 'failed' END
           AS status,
       coalesce(n, 0) AS n_results, coalesce(entries, []) AS context, answer
FROM questions
LEFT JOIN asked USING (question_id)
LEFT JOIN gathered USING (question_id)
LEFT JOIN (SELECT question_id, reply AS answer FROM latest WHERE kind = 'answer')
    USING (question_id)
