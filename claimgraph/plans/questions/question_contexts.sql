SELECT question_id, question, count(row_no) AS n_results,
       coalesce(
           list(struct_pack(head_name, m.predicate, tail_name, m.source, evidence) ORDER BY row_no)
               FILTER (row_no <= 20),
           []
       ) AS context,
       n_results > 20 AS truncated
FROM questions LEFT JOIN $match_questions m USING (question_id)
GROUP BY question_id, question
