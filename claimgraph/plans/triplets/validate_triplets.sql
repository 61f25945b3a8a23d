SELECT record_id, verdict, head, predicate, tail, source,
       coalesce(array_to_string(papers, '|'), '') AS pubmed_ids
FROM $checked_feed
