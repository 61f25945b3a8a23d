-- The questions whose own fields make a lookup.
SELECT question_id, (term).$fold AS needle, direction, predicate AS only_predicate,
       source AS only_source, coalesce(max_rows, 10) AS max_rows
FROM questions
WHERE needle <> '' AND direction IN ('head', 'tail')
