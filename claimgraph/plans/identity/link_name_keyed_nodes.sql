WITH nodes AS (SELECT *, nullif((name).$fold, '') AS name_key FROM stored_nodes)
SELECT n.ontology_id, n.node_type, count(c.ontology_id) AS n_candidates,
       min(c.ontology_id) AS target_id,
       (SELECT count(*) FROM $edges_by_end e WHERE e.ontology_id = n.ontology_id) AS n_edges
FROM nodes n
LEFT JOIN nodes c
    ON c.ontology_id <> c.name AND c.node_type = n.node_type AND c.name_key = n.name_key
WHERE n.ontology_id = n.name
GROUP BY n.ontology_id, n.node_type
