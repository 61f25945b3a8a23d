-- The edges that have a node at both ends, with the types of these.
SELECT head_ontology_id AS head, tail_ontology_id AS tail, predicate, source, pubmed_ids,
       h.node_type AS head_type, t.node_type AS tail_type, h.name AS head_name
FROM stored_edges
JOIN stored_nodes h ON h.ontology_id = head_ontology_id
JOIN stored_nodes t ON t.ontology_id = tail_ontology_id
