WITH stages AS (
    SELECT source, 'loaded' AS stage FROM $dump_rows
    UNION ALL
    SELECT source, 'named' FROM $dump_rows WHERE head IS NOT NULL AND tail IS NOT NULL
    UNION ALL
    SELECT source, 'cleaned' FROM $dump_rows
    WHERE head_key <> tail_key OR (head_key = tail_key AND source = 'CTD_exposure_events')
    GROUP BY source, claim, predicate
    UNION ALL
    SELECT source, 'produced' FROM $source_triplets
    UNION ALL
    SELECT source, 'unified' FROM $unified_statements
    UNION ALL
    SELECT unnest($source_names), NULL
)
SELECT coalesce(source, 'total') AS source,
       count(*) FILTER (stage = 'loaded') AS n_loaded,
       count(*) FILTER (stage = 'named') AS n_named,
       count(*) FILTER (stage = 'cleaned') AS n_cleaned,
       count(*) FILTER (stage = 'produced') AS n_produced,
       count(*) FILTER (stage = 'unified') AS n_unified,
       n_produced - n_unified AS n_removed
FROM stages
GROUP BY ROLLUP (stages.source)
