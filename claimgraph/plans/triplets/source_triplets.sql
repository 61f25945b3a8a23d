-- Each source's own triplets: the first row of every claim that names two different things.
SELECT *, coalesce(array_to_string(papers, '|'), '') AS pubmed_ids
FROM $dump_rows
WHERE head_key <> tail_key
QUALIFY row_number() OVER (PARTITION BY source, claim, predicate ORDER BY line_no) = 1
