WITH effects AS (
    SELECT DISTINCT head, tail, predicate
    FROM $typed_edges
    WHERE head_type = 'Chemical' AND tail_type = 'Phenotype'
      AND predicate IN ('INCREASES', 'DECREASES')
), peers AS (
    SELECT a.head AS chemical, b.head AS peer
    FROM effects a JOIN effects b USING (tail, predicate)
    WHERE a.head <> b.head
    GROUP BY ALL
    HAVING count(*) >= 2
), proposals AS (
    SELECT chemical, tail AS outcome, count(DISTINCT peer) AS n_peers
    FROM peers JOIN $typed_edges ON head = peer
    WHERE predicate = 'TREATS' AND tail_type = 'Disease'
    GROUP BY ALL
)
SELECT chemical AS chemical_id,
       row_number() OVER (PARTITION BY chemical ORDER BY n_peers DESC, outcome)::INT AS place,
       outcome AS disease_id, n_peers
FROM proposals ANTI JOIN $chemical_reach USING (chemical, outcome)
QUALIFY place <= 10
