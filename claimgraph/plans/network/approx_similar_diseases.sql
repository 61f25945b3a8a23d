WITH sets AS (
    SELECT chemical, outcome, count(*) OVER (PARTITION BY outcome) AS size
    FROM $chemical_reach
    WHERE tail_type = 'Disease'
    QUALIFY size >= 5
)
SELECT a.outcome AS disease_a, b.outcome AS disease_b,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.chemical = b.chemical AND a.outcome < b.outcome
GROUP BY a.outcome, b.outcome, a.size, b.size
HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))
