WITH texts AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0),
places AS (
  SELECT is_item, id, n_words, start,
    list(word) OVER (PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
  FROM (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
          generate_subscripts(words, 1) AS start FROM texts)),
windows AS MATERIALIZED (
  SELECT is_item, id, size, start, list_aggregate(ahead[1:size], 'string_agg', ' ') AS phrase
  FROM places JOIN sizes ON size <= len(ahead) AND (NOT is_item OR size = least(n_words, 10))),
hits AS (
  SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM (SELECT d.id, b.id::varchar AS item, unnest(range(d.start, d.start + d.size)) AS word
        FROM windows d JOIN windows b USING (phrase) WHERE b.is_item AND NOT d.is_item)
  GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
  coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
  n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
