WITH touching AS (
    SELECT unnest(list_distinct([head, tail])) AS ontology_id, * FROM $typed_edges
), commonest AS (
    SELECT ontology_id, predicate AS top_predicate
    FROM touching
    GROUP BY ontology_id, predicate
    QUALIFY row_number() OVER (PARTITION BY ontology_id ORDER BY count(*) DESC, predicate) = 1
)
SELECT ontology_id, name, node_type,
       count(*) FILTER (head = ontology_id) AS n_out, count(*) FILTER (tail = ontology_id) AS n_in,
       count(DISTINCT if(head = ontology_id, tail, head)) FILTER (head <> tail) AS n_neighbours,
       coalesce(list_unique(flatten(list(pubmed_ids))), 0)::BIGINT AS n_papers, top_predicate
FROM stored_nodes LEFT JOIN touching USING (ontology_id) LEFT JOIN commonest USING (ontology_id)
GROUP BY ontology_id, name, node_type, top_predicate
