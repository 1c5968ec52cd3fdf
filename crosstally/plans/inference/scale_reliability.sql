WITH items AS (SELECT question FROM questions WHERE ordinal BETWEEN 5 AND 12),
rising AS (
    SELECT * REPLACE (if(question = 'days_indoors' AND code = 5, 0, code) AS code)
    FROM earlier_codes
),
scores AS (
    SELECT question, code, sum(code) OVER (PARTITION BY response) AS total
    FROM rising JOIN items USING (question)
    QUALIFY count(*) OVER (PARTITION BY response) = 8
)
SELECT question, count(code) AS n, nullif(corr(code, total - code), 'NaN') AS rest_correlation,
       7 / 6 * (1 - (sum(var_samp(code)) OVER () - var_samp(code))
                    / nullif(var_samp(total - code), 0)) AS alpha_without,
       8 / 7 * (1 - sum(var_samp(code)) OVER () / nullif(var_samp(total), 0)) AS alpha
FROM items LEFT JOIN scores USING (question) GROUP BY question
