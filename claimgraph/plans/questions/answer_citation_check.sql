WITH cited AS (
    SELECT question_id, context,
           unnest(list_distinct(regexp_extract_all(answer, '[0-9]{7,}'))) AS paper
    FROM $answer_questions
    WHERE status IN ('ok', 'failed')
)
SELECT question_id, paper,
       CASE WHEN list_contains(
                flatten(list_transform(context, lambda c: string_split(c.evidence, '|'))), paper
            ) THEN 'in_context'
            WHEN paper IN (SELECT unnest(pubmed_ids) FROM stored_edges) THEN 'in_graph'
            ELSE 'unknown' END AS verdict
FROM cited
