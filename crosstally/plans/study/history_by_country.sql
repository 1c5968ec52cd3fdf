SELECT country, count(*) FILTER (mental_health_history = 'No') AS no_count,
       count(*) FILTER (mental_health_history = 'Maybe') AS maybe_count,
       count(*) FILTER (mental_health_history = 'Yes') AS yes_count, count(*) AS total,
       round_even(no_count / total * 100 * 100, 0) / 100 AS no_pct,
       round_even(maybe_count / total * 100 * 100, 0) / 100 AS maybe_pct,
       round_even(yes_count / total * 100 * 100, 0) / 100 AS yes_pct
FROM distinct_rows
WHERE country IS NOT NULL AND mental_health_history IN ('No', 'Maybe', 'Yes')
GROUP BY country
