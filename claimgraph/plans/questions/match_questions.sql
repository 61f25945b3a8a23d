SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY turn)::INT AS row_no,
       head_ontology_id, head_name, predicate, tail_ontology_id, tail_name, source, evidence
FROM $form_hits JOIN $relation_ends USING (direction, ontology_id)
WHERE predicate = coalesce(only_predicate, predicate) AND source = coalesce(only_source, source)
QUALIFY row_no <= max_rows
