WITH counts AS (
    SELECT 'total' AS dimension, 'all' AS label, count(*) AS n_triplets,
           min([source_rank, line_no]) AS seen
    FROM $unified_statements
    UNION ALL
    SELECT 'source', source, count(*), min([source_rank, line_no])
    FROM $unified_statements GROUP BY source
    UNION ALL
    SELECT 'predicate', predicate, count(*), min([source_rank, line_no])
    FROM $unified_statements GROUP BY predicate
)
SELECT dimension, label, n_triplets,
       row_number() OVER (PARTITION BY dimension ORDER BY n_triplets DESC, seen)::INT AS place
FROM counts
