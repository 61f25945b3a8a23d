-- The edges that have a node at both ends, with the names of these and the evidence as text.
SELECT head_ontology_id, h.name AS head_name, predicate, tail_ontology_id, t.name AS tail_name,
       source, coalesce(array_to_string(pubmed_ids, '|'), '') AS evidence,
       (h.name).$lower AS head_text, (t.name).$lower AS tail_text,
       row_number() OVER (
           ORDER BY h.name, t.name, predicate, source, head_ontology_id, tail_ontology_id
       ) AS turn
FROM stored_edges
JOIN stored_nodes h ON h.ontology_id = head_ontology_id
JOIN stored_nodes t ON t.ontology_id = tail_ontology_id
