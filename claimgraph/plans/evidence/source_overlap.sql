WITH items AS (
    SELECT 'statement' AS grain, string_agg(DISTINCT source, '|' ORDER BY source) AS sources
    FROM $source_triplets GROUP BY head_key, predicate, tail_key
    UNION ALL
    SELECT 'pair', string_agg(DISTINCT source, '|' ORDER BY source)
    FROM $source_triplets GROUP BY head_key, tail_key
)
SELECT grain, sources, count(*) AS n_items FROM items GROUP BY ALL
