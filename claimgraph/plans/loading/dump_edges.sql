-- The edges of the dumps, each with the evidence of its first triplet.
SELECT coalesce(nullif(head_id, ''), head) AS head_ontology_id,
       coalesce(nullif(tail_id, ''), tail) AS tail_ontology_id,
       predicate, source, arg_min(papers, line_no) AS pubmed_ids
FROM $source_triplets
GROUP BY ALL
