-- The valid submitted triplets with the ids of their ends.
SELECT coalesce(nullif(head_id, ''), head) AS head_ontology_id,
       coalesce(nullif(tail_id, ''), tail) AS tail_ontology_id, *
FROM $checked_feed
WHERE verdict = 'ok'
