SELECT head_ontology_id, tail_ontology_id, predicate, source,
       coalesce(array_to_string(pubmed_ids, '|'), '') AS pubmed_ids,
       h.name AS head_name, h.node_type AS head_type, t.name AS tail_name, t.node_type AS tail_type
FROM $dump_edges
JOIN $graph_nodes h ON h.ontology_id = head_ontology_id
JOIN $graph_nodes t ON t.ontology_id = tail_ontology_id
