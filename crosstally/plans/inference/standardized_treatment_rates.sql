SELECT country, count(*) AS n, sum(treatment)::BIGINT AS observed, sum(rate) AS expected,
       observed / nullif(expected, 0) AS ratio
FROM (
    SELECT country, treatment, avg(treatment) OVER (
        PARTITION BY [if(code IN (0, 1), code, -1)
                      FOR code IN [gender, self_employed, family_history, coping_struggles]]
    ) AS rate
    FROM coded_responses WHERE country IS NOT NULL AND treatment IN (0, 1)
)
GROUP BY country
