WITH codes AS (
    SELECT country, question AS outcome, code FROM earlier_codes UNION ALL FROM current_codes
),
grid AS (
    SELECT country, unnest((SELECT list(outcome) FROM outcomes)) AS outcome
    FROM (SELECT country FROM coded_responses UNION SELECT country FROM distinct_rows)
    WHERE country IS NOT NULL
)
SELECT country, outcome, count(code) AS n, avg(code) AS mean, stddev_samp(code) AS std,
       std / sqrt(n) AS sem
FROM grid LEFT JOIN codes USING (country, outcome) GROUP BY country, outcome
