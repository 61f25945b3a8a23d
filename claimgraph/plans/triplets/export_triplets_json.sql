SELECT record_id, head, head_id, head_type, predicate, tail, tail_id, tail_type, source,
       papers AS pubmed_ids, direct_evidence
FROM $checked_feed
WHERE verdict = 'ok'
