WITH offers AS (
    SELECT head_ontology_id, tail_ontology_id, predicate, source, pubmed_ids,
           NULL::BIGINT AS record_id
    FROM stored_edges
    UNION ALL
    SELECT head_ontology_id, tail_ontology_id, predicate, source, papers, record_id
    FROM $feed_edges
)
SELECT * REPLACE (coalesce(array_to_string(pubmed_ids, '|'), '') AS pubmed_ids)
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY head_ontology_id, tail_ontology_id, predicate, source
    ORDER BY record_id NULLS FIRST
) = 1
