SELECT gram, count(*) AS n_names
FROM (SELECT unnest(list_distinct(range(1, length(text) - 1).list_transform(
                 lambda place: substr(text, place, 3)))) AS gram
      FROM (SELECT (name).$lower AS text FROM stored_nodes))
GROUP BY gram
