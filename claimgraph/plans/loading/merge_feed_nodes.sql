WITH offers AS (
    SELECT ontology_id, name, node_type, NULL::BIGINT AS record_id, 0 AS side FROM stored_nodes
    UNION ALL
    SELECT head_ontology_id, head, head_type, record_id, 0 FROM $feed_edges
    UNION ALL
    SELECT tail_ontology_id, tail, tail_type, record_id, 1 FROM $feed_edges
)
SELECT * EXCLUDE side
FROM offers
QUALIFY row_number() OVER (PARTITION BY ontology_id ORDER BY record_id NULLS FIRST, side) = 1
