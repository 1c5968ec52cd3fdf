SELECT *, 1.96 * sem AS margin,
       (row_number() OVER (PARTITION BY question_a, question_b
                           ORDER BY mean DESC, code_a, code_b))::INT AS place
FROM (
    SELECT question_a, question_b, code_a, code_b, count(*) AS n, sum(code) / count(*) AS mean,
           stddev_samp(code) / sqrt(count(*)) AS sem
    FROM code_pairs JOIN earlier_codes USING (response)
    WHERE question = 'treatment' AND question NOT IN (question_a, question_b)
    GROUP BY ALL
)
