-- Every submitted record once, tidied, with its verdict.
SELECT * EXCLUDE (head, tail, pubmed_ids),
       (head).$strip AS head, (tail).$strip AS tail, coalesce((pubmed_ids).$tidy, []) AS papers,
       CASE WHEN head IS NULL THEN 'no_head'
            WHEN (head_type IN ('Chemical', 'Disease', 'Phenotype')) IS NOT TRUE
            THEN 'bad_head_type'
            WHEN (predicate IN ('CAUSES', 'TREATS', 'ASSOCIATED_WITH', 'INCREASES', 'DECREASES',
                                'LINKED_TO', 'MARKER_MECHANISM')) IS NOT TRUE
            THEN 'bad_predicate'
            WHEN tail IS NULL THEN 'no_tail'
            WHEN (tail_type IN ('Chemical', 'Disease', 'Phenotype')) IS NOT TRUE
            THEN 'bad_tail_type'
            WHEN source IS NULL THEN 'no_source'
            WHEN (head).$fold = (tail).$fold THEN 'self_loop'
            ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT * FROM triplet_feed)
