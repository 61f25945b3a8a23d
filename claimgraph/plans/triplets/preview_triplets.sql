SELECT source, row_number() OVER (PARTITION BY source ORDER BY line_no)::INT AS row_no,
       head, predicate, tail, tail_type, count(*) OVER (PARTITION BY source) AS n_triplets
FROM $source_triplets
QUALIFY row_no <= 3
