SELECT row_number() OVER (ORDER BY turn)::INT AS row_no, head_name AS chemical, evidence
FROM $relations
WHERE contains(tail_text, 'alopecia') AND predicate = 'CAUSES'
QUALIFY row_no <= 10
