WITH records AS (
    SELECT 'nodes' AS folder, [ontology_id, name, node_type] AS cells FROM stored_nodes
    UNION ALL
    SELECT if(head_ontology_id IN (SELECT ontology_id FROM stored_nodes)
              AND tail_ontology_id IN (SELECT ontology_id FROM stored_nodes),
              'relationships', 'rejects'),
           [head_ontology_id, tail_ontology_id, 'RELATES_TO', predicate, source,
            coalesce(array_to_string(pubmed_ids, '|'), '')]
    FROM stored_edges
)
SELECT folder,
       array_to_string(list_transform(cells, lambda c: '"' || replace(c, '"', '""') || '"'), ',')
           AS csv_record
FROM records
