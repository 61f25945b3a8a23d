-- The first triplet of every statement, across sources.
SELECT *
FROM $source_triplets
QUALIFY row_number() OVER (
    PARTITION BY head_key, predicate, tail_key ORDER BY source_rank, line_no
) = 1
