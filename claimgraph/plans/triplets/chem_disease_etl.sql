SELECT line_no, head, head_id, head_type, predicate, tail, tail_id, tail_type, source,
       pubmed_ids, direct_evidence
FROM $source_triplets
WHERE source = 'CTD_chemicals_diseases'
