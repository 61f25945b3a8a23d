WITH problems(problem, ontology_id) AS (
    SELECT 'missing_node', ontology_id FROM $edges_by_end ANTI JOIN stored_nodes USING (ontology_id)
    UNION
    SELECT 'self_edge', head_ontology_id FROM stored_edges WHERE head_ontology_id = tail_ontology_id
    UNION
    SELECT 'isolated', ontology_id FROM stored_nodes ANTI JOIN $edges_by_end USING (ontology_id)
    UNION
    SELECT 'empty_name', ontology_id FROM stored_nodes WHERE (name).$strip = ''
    UNION
    SELECT 'head_not_chemical', ontology_id
    FROM stored_nodes JOIN stored_edges ON ontology_id = head_ontology_id
    WHERE node_type <> 'Chemical'
    UNION
    SELECT 'tail_not_outcome', ontology_id
    FROM stored_nodes JOIN stored_edges ON ontology_id = tail_ontology_id
    WHERE node_type NOT IN ('Disease', 'Phenotype')
)
SELECT problem, ontology_id, count(predicate) AS n_edges
FROM problems LEFT JOIN $edges_by_end USING (ontology_id)
GROUP BY ALL
