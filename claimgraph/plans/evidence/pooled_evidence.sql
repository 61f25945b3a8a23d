WITH pooled AS (
    SELECT head_key, predicate, tail_key, count(*) AS n_rows,
           count(DISTINCT source)::INT AS n_sources,
           list_sort(list_distinct(flatten(list(papers)))) AS pool
    FROM $dump_rows
    WHERE head_key <> tail_key
    GROUP BY ALL
)
SELECT head_key, predicate, tail_key, n_rows, n_sources, len(pool) AS n_papers,
       len(pool) - len(list_intersect(pool, u.papers)) AS n_papers_lost,
       coalesce(array_to_string(pool, '|'), '') AS papers
FROM pooled JOIN $unified_statements u USING (head_key, predicate, tail_key)
