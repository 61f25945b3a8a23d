SELECT ontology_id, (name).$lower AS text FROM stored_nodes
