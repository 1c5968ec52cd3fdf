SELECT country, occupation, outcome, count(*) AS group_size, count(code) AS n, avg(code) AS mean,
       stddev_samp(code) AS std, std / sqrt(n) AS sem, mean - 1.96 * sem AS ci_low,
       mean + 1.96 * sem AS ci_high
FROM (
    FROM coded_responses UNPIVOT INCLUDE NULLS (value FOR outcome IN (
        growing_stress, treatment, mental_health_history, mood_swings, coping_struggles))
) LEFT JOIN scales ON question = outcome AND code = value
WHERE country IS NOT NULL AND occupation IS NOT NULL
GROUP BY country, occupation, outcome
