SELECT r.source, r.line_no,
       CASE WHEN r.head IS NULL OR r.tail IS NULL THEN 'missing_name'
            WHEN r.head_key = r.tail_key THEN 'self_loop'
            WHEN t.line_no IS NULL THEN 'source_duplicate'
            WHEN (w.source, w.line_no) <> (r.source, r.line_no) THEN 'unify_duplicate'
            ELSE 'kept' END AS fate,
       w.source AS winner_source, w.line_no AS winner_line_no
FROM $dump_rows r
LEFT JOIN $unified_statements w USING (head_key, predicate, tail_key)
LEFT JOIN $source_triplets t ON t.source = r.source AND t.line_no = r.line_no
