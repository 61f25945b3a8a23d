WITH pairs AS (
    SELECT chemicalid, diseaseid,
           max(CASE WHEN regexp_full_match((inferencescore).$strip, '[0-9]+(\.[0-9]+)?')
                    THEN (inferencescore).$strip::DOUBLE END) AS best_score,
           count(DISTINCT inferencegenesymbol) FILTER (inferencegenesymbol NOT IN $tokens)
               AS n_genes
    FROM chem_disease
    WHERE chemicalid NOT IN $tokens AND diseaseid NOT IN $tokens
    GROUP BY ALL
    HAVING count(*) FILTER ((directevidence).$fold IN ('marker/mechanism', 'therapeutic')) = 0
)
SELECT chemicalid,
       row_number() OVER (
           PARTITION BY chemicalid ORDER BY best_score DESC, n_genes DESC, diseaseid
       )::INT AS place,
       diseaseid, best_score, n_genes
FROM pairs
WHERE best_score IS NOT NULL
QUALIFY place <= 10
