WITH support AS (
    SELECT tail, predicate, head, head_name,
           list_unique(flatten(list(pubmed_ids)))::BIGINT AS n_papers,
           count(DISTINCT source)::INT AS n_sources
    FROM $typed_edges
    WHERE head_type = 'Chemical' AND tail_type = 'Disease'
    GROUP BY ALL
)
SELECT tail AS disease_id, predicate,
       row_number() OVER (
           PARTITION BY tail, predicate ORDER BY n_papers DESC, n_sources DESC, head
       )::INT AS place,
       head AS chemical_id, head_name AS chemical, n_papers, n_sources
FROM support
QUALIFY place <= 10
