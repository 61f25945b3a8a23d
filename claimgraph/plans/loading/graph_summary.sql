SELECT (SELECT count(*) FROM stored_nodes) AS n_nodes,
       (SELECT count(*) FROM stored_edges) AS n_edges
