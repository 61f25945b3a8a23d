WITH sides AS (
    SELECT source, n.pubmed_ids IS NOT NULL AS expected, o.pubmed_ids IS NOT NULL AS present
    FROM $dump_edges n
    FULL JOIN stored_edges o USING (head_ontology_id, tail_ontology_id, predicate, source)
)
SELECT source, count(*) FILTER (expected) AS n_expected, count(*) FILTER (present) AS n_stored,
       n_stored >= n_expected AS complete_by_count,
       count(*) FILTER (NOT present) AS n_missing, count(*) FILTER (NOT expected) AS n_surplus
FROM (SELECT unnest($source_names) AS source) LEFT JOIN sides USING (source)
GROUP BY source
