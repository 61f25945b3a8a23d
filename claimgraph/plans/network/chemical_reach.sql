-- Each chemical with each disease and phenotype that it has an edge to.
SELECT DISTINCT head AS chemical, tail AS outcome, tail_type
FROM $typed_edges
WHERE head_type = 'Chemical' AND tail_type IN ('Disease', 'Phenotype')
