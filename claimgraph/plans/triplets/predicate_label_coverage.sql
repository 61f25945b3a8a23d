WITH labels AS (
    SELECT 1 AS source_rank, line_no, if(directevidence IN $tokens, NULL, directevidence) AS cell
    FROM chem_disease
    UNION ALL
    SELECT 2, line_no, if(outcomerelationship IN $tokens, NULL, outcomerelationship)
    FROM exposure_events
    UNION ALL
    SELECT 3, line_no,
           if(interactionactions NOT IN $tokens, split_part(interactionactions, '^', 1), NULL)
    FROM pheno_interactions
), folded AS (
    SELECT source_rank, line_no, (cell).$fold AS label FROM labels
)
SELECT source, label, predicate,
       coalesce(CASE source_rank
           WHEN 1 THEN label IN ('marker/mechanism', 'therapeutic')
           WHEN 2 THEN regexp_matches(label, 'cause|associated|association|link')
           ELSE label IN ('increases', 'decreases', 'inhibits', 'causes', 'affects', 'associated')
       END, false) AS recognised,
       count(*) AS n_rows
FROM folded JOIN $dump_rows USING (source_rank, line_no)
GROUP BY ALL
