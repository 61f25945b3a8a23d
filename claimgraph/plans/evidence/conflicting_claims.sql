WITH roles(predicate, kind, side) AS (
    VALUES ('TREATS', 'treats_vs_causes', 'a'), ('CAUSES', 'treats_vs_causes', 'b'),
           ('MARKER_MECHANISM', 'treats_vs_causes', 'b'),
           ('INCREASES', 'increases_vs_decreases', 'a'),
           ('DECREASES', 'increases_vs_decreases', 'b')
), sides AS (
    SELECT head_ontology_id, tail_ontology_id, kind, side,
           list_distinct(flatten(list(pubmed_ids))) AS papers
    FROM stored_edges JOIN roles USING (predicate)
    GROUP BY ALL
)
SELECT head_ontology_id, tail_ontology_id, kind, len(a.papers) AS n_papers_a,
       len(b.papers) AS n_papers_b, len(list_intersect(a.papers, b.papers)) AS n_papers_both
FROM sides a JOIN sides b USING (head_ontology_id, tail_ontology_id, kind)
WHERE a.side = 'a' AND b.side = 'b'
