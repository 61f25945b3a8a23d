WITH moved AS (
    SELECT coalesce(h.target_id, head_ontology_id) AS head_ontology_id,
           coalesce(t.target_id, tail_ontology_id) AS tail_ontology_id,
           predicate, source, pubmed_ids AS papers, coalesce(h.target_id, t.target_id) AS target
    FROM stored_edges e
    LEFT JOIN $link_name_keyed_nodes h ON h.ontology_id = e.head_ontology_id
    LEFT JOIN $link_name_keyed_nodes t ON t.ontology_id = e.tail_ontology_id
), gathered AS (
    SELECT * EXCLUDE (papers, target), flatten(list(papers)) AS papers,
           count(*) AS n_edges, count(target) AS n_moved
    FROM moved
    GROUP BY ALL
)
SELECT head_ontology_id, tail_ontology_id, predicate, source,
       coalesce(array_to_string(if(n_edges = 1, papers, list_sort(list_distinct(papers))), '|'), '')
           AS pubmed_ids,
       n_edges, n_moved
FROM gathered
