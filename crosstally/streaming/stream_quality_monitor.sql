SELECT received_at::DATE AS received_date, question, count(*) AS messages,
       count(*) FILTER (answer IS NULL) AS missing_count,
       count(*) FILTER (NOT list_contains(answers, answer)) AS off_scale_count,
       100 * off_scale_count / count(*) AS off_scale_pct
FROM (
    FROM (SELECT * EXCLUDE (message_id, response_id, revision, withdrawn)
          FROM messages WHERE NOT withdrawn)
    UNPIVOT INCLUDE NULLS (answer FOR question IN (COLUMNS(* EXCLUDE (received_at))))
) JOIN questions USING (question)
GROUP BY received_date, question
