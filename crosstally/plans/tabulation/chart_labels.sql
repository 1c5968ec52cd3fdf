SELECT occupation, answer AS work_interest,
       count(*) FILTER (c.work_interest = code) / count(*) * 100 AS pct,
       CASE WHEN pct > 0 THEN printf('%.1f%%', pct) END AS pct_label
FROM coded_responses c JOIN scales ON question = 'work_interest'
WHERE occupation IS NOT NULL AND c.work_interest IN (1, 2, 3)
GROUP BY occupation, answer
