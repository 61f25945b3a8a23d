-- Every relation twice, seen from its head and from its tail.
SELECT 'head' AS direction, head_ontology_id AS ontology_id, * FROM $relations
UNION ALL
SELECT 'tail', tail_ontology_id, * FROM $relations
