WITH nodes AS MATERIALIZED (
    SELECT ontology_id, (name).$lower AS text, record_id FROM $merge_feed_nodes
), hits AS MATERIALIZED (
    SELECT f.*, ontology_id FROM $valid_forms f JOIN nodes ON contains(text, needle)
), ends AS (
    SELECT unnest(['head', 'tail']) AS direction,
           unnest([head_ontology_id, tail_ontology_id]) AS ontology_id, predicate, source,
           coalesce(e.record_id, h.record_id, t.record_id) IS NULL AS was_whole
    FROM $merge_feed_edges e
    JOIN nodes h ON h.ontology_id = head_ontology_id
    JOIN nodes t ON t.ontology_id = tail_ontology_id
)
SELECT question_id, count(*) FILTER (was_whole) AS n_before, count(*) AS n_after,
       n_before = 0 AS first_answer
FROM hits JOIN ends USING (direction, ontology_id)
WHERE predicate = coalesce(only_predicate, predicate) AND source = coalesce(only_source, source)
GROUP BY question_id
HAVING n_after > n_before
