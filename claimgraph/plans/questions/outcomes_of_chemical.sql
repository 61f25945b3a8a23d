SELECT row_number() OVER (ORDER BY turn)::INT AS row_no, tail_name AS disease,
       predicate AS relationship, evidence
FROM $relations
WHERE contains(head_text, 'lead')
QUALIFY row_no <= 10
