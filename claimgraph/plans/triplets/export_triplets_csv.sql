SELECT array_to_string(list_transform(
    [head, head_id, head_type, predicate, tail, tail_id, tail_type, source, pubmed_ids],
    lambda cell: CASE WHEN regexp_matches(cell, '[,"\r\n]')
                      THEN '"' || replace(cell, '"', '""') || '"'
                      ELSE coalesce(cell, '') END
), ',') AS csv_record
FROM $unified_statements
