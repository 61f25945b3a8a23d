SELECT ontology_id, name, node_type, source AS first_source, line_no AS first_line_no,
       count(*) OVER (PARTITION BY ontology_id) AS n_mentions
FROM $dump_mentions
QUALIFY row_number() OVER (PARTITION BY ontology_id ORDER BY source_rank, line_no, side) = 1
