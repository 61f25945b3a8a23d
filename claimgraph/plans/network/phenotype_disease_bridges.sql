SELECT d.outcome AS disease_id,
       row_number() OVER (PARTITION BY d.outcome ORDER BY count(*) DESC, p.outcome)::INT AS place,
       p.outcome AS phenotype_id, count(*) AS n_chemicals
FROM $chemical_reach d JOIN $chemical_reach p USING (chemical)
WHERE d.tail_type = 'Disease' AND p.tail_type = 'Phenotype'
GROUP BY d.outcome, p.outcome
HAVING count(*) >= 2
QUALIFY place <= 5
