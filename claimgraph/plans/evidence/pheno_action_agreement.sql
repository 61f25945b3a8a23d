WITH reports AS (
    SELECT chemicalid, phenotypeid, organismid,
           list_transform(string_split(coalesce(interactionactions, ''), '|'),
                          lambda item: split_part(item, '^', 1).$fold) AS verbs,
           list_contains(verbs, 'increases') AS up,
           list_has_any(verbs, ['decreases', 'inhibits']) AS down
    FROM pheno_interactions
    WHERE chemicalid NOT IN $tokens AND phenotypeid NOT IN $tokens
)
SELECT chemicalid, phenotypeid,
       count(*) FILTER (up AND NOT down) AS n_up, count(*) FILTER (down AND NOT up) AS n_down,
       count(*) FILTER (up AND down) AS n_mixed, count(*) FILTER (NOT up AND NOT down) AS n_other,
       count(DISTINCT organismid) FILTER (organismid NOT IN $tokens) AS n_organisms
FROM reports
GROUP BY ALL
