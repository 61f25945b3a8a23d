WITH sides AS (
    SELECT head_ontology_id, tail_ontology_id, predicate, source,
           CASE WHEN o.pubmed_ids IS NULL THEN 'added'
                WHEN n.pubmed_ids IS NULL THEN 'withdrawn'
                ELSE 'evidence_changed' END AS difference,
           list_distinct(coalesce(n.pubmed_ids, [])) AS new_papers,
           list_distinct(coalesce(o.pubmed_ids, [])) AS old_papers
    FROM $dump_edges n
    FULL JOIN stored_edges o USING (head_ontology_id, tail_ontology_id, predicate, source)
)
SELECT * EXCLUDE (new_papers, old_papers),
       len(new_papers) - len(list_intersect(new_papers, old_papers)) AS n_papers_gained,
       len(old_papers) - len(list_intersect(new_papers, old_papers)) AS n_papers_lost
FROM sides
WHERE difference <> 'evidence_changed' OR n_papers_gained + n_papers_lost > 0
