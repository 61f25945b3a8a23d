SELECT head_ontology_id AS chemical_id, head_name AS chemical,
       count(DISTINCT tail_ontology_id) AS n_outcomes
FROM $relations cure
WHERE predicate = 'TREATS' AND EXISTS (
    FROM $relations harm
    WHERE harm.tail_ontology_id = cure.tail_ontology_id AND contains(harm.head_text, 'lead')
      AND harm.predicate IN ('CAUSES', 'MARKER_MECHANISM')
)
GROUP BY ALL
