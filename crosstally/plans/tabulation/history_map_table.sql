SELECT (row_number() OVER (ORDER BY world_region NULLS LAST, country))::INT AS place, country,
       world_region, total, yes_count, 100 * yes_count / total AS yes_pct
FROM countries LEFT JOIN (
    SELECT country, count(*) AS total, count(*) FILTER (mental_health_history = 3) AS yes_count
    FROM coded_responses WHERE mental_health_history IN (1, 2, 3) GROUP BY country
) USING (country)
