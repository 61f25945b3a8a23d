WITH new_nodes AS (
    SELECT ontology_id, arg_min(source, source_rank) AS source
    FROM $dump_mentions JOIN $source_completeness USING (source)
    ANTI JOIN stored_nodes USING (ontology_id)
    WHERE NOT complete_by_count
    GROUP BY ontology_id
)
SELECT source, n_expected AS expected_edges, n_stored AS edges_before,
       if(complete_by_count, 'skipped', 'loaded') AS action,
       if(complete_by_count, 0, n_missing) AS edges_added,
       (SELECT count(*) FROM new_nodes n WHERE n.source = c.source) AS nodes_added,
       n_stored + edges_added AS edges_after
FROM $source_completeness c
