WITH edges AS (
    FROM stored_edges WHERE source <> 'CTD_pheno_term_ixns'
    UNION ALL BY NAME
    FROM $dump_edges WHERE source = 'CTD_pheno_term_ixns'
), nodes AS (
    SELECT ontology_id, name FROM stored_nodes
    UNION ALL
    SELECT ontology_id, first(name ORDER BY line_no, side)
    FROM $dump_mentions ANTI JOIN stored_nodes USING (ontology_id)
    WHERE source = 'CTD_pheno_term_ixns'
    GROUP BY ontology_id
)
SELECT head_ontology_id, tail_ontology_id, predicate, source,
       coalesce(array_to_string(pubmed_ids, '|'), '') AS pubmed_ids,
       h.name AS head_name, t.name AS tail_name
FROM edges
LEFT JOIN nodes h ON h.ontology_id = head_ontology_id
LEFT JOIN nodes t ON t.ontology_id = tail_ontology_id
