WITH sets AS (
    SELECT chemical, outcome, count(*) OVER (PARTITION BY chemical) AS size
    FROM $chemical_reach
    QUALIFY size >= 5
)
SELECT a.chemical AS chemical_a, b.chemical AS chemical_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.outcome = b.outcome AND a.chemical < b.chemical
GROUP BY a.chemical, b.chemical, a.size, b.size
HAVING 2 * count(*) >= a.size + b.size - count(*)
