WITH variants AS (
    SELECT DISTINCT unnest(['id_many_names', 'id_many_types', 'name_many_ids']) AS kind,
                    unnest([ontology_id, ontology_id, name_key]) AS subject,
                    unnest([name_key, node_type, ontology_id]) AS variant
    FROM $dump_mentions
    WHERE name <> ''
)
SELECT kind, subject, count(*) AS n_variants, string_agg(variant, '|' ORDER BY variant) AS variants
FROM variants
GROUP BY ALL
HAVING count(*) >= 2
