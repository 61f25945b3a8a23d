SELECT paper, count(*) AS n_edges, count(DISTINCT head_ontology_id) AS n_heads,
       count(DISTINCT tail_ontology_id) AS n_tails, count(DISTINCT source)::INT AS n_sources,
       count(*) FILTER (n_papers = 1) AS n_sole_edges
FROM (
    SELECT * EXCLUDE papers, unnest(papers) AS paper
    FROM (SELECT * EXCLUDE pubmed_ids, list_distinct(pubmed_ids) AS papers,
                 list_unique(pubmed_ids) AS n_papers
          FROM stored_edges)
)
GROUP BY paper
