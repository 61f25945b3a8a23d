-- Every stored edge under the id at each of its ends; an edge to itself comes once.
SELECT unnest(list_distinct([head_ontology_id, tail_ontology_id])) AS ontology_id, *
FROM stored_edges
