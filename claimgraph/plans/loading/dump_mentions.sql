-- The head and the tail of every triplet of the dumps.
SELECT coalesce(nullif(head_id, ''), head) AS ontology_id, head AS name, head_key AS name_key,
       head_type AS node_type, source_rank, source, line_no, 0 AS side
FROM $source_triplets
UNION ALL
SELECT coalesce(nullif(tail_id, ''), tail), tail, tail_key, tail_type, source_rank, source,
       line_no, 1
FROM $source_triplets
