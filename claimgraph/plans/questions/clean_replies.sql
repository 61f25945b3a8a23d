SELECT reply_id, question_id, coalesce(contains(reply, '```'), false) AS fenced,
       (CASE WHEN fenced THEN regexp_replace(string_split(reply, '```')[2], '^cypher', '')
             ELSE reply END).$strip AS query_text
FROM model_replies
WHERE kind = 'query'
