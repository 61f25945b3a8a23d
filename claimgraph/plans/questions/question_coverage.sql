WITH counts AS (
    SELECT question_id, count(DISTINCT ontology_id) AS nodes, count(turn) AS edges,
           count(*) FILTER (predicate = coalesce(only_predicate, predicate)
                            AND source = coalesce(only_source, source)) AS passing
    FROM $form_hits LEFT JOIN $relation_ends USING (direction, ontology_id)
    GROUP BY question_id
)
SELECT question_id,
       CASE WHEN needle IS NULL THEN 'no_lookup' WHEN nodes IS NULL THEN 'unknown_term'
            WHEN edges = 0 THEN 'no_edges' WHEN passing = 0 THEN 'filtered_out'
            ELSE 'answered' END AS verdict,
       coalesce(nodes, 0) AS n_nodes, coalesce(edges, 0) AS n_edges,
       coalesce(passing, 0) AS n_matches
FROM questions LEFT JOIN $valid_forms USING (question_id) LEFT JOIN counts USING (question_id)
