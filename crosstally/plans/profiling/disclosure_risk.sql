SELECT country, count(*) AS n, count(*) FILTER (alike = 1) AS unique_count,
       count(*) FILTER (alike < 5) AS exposed_count, 100 * exposed_count / n AS exposed_pct
FROM (
    SELECT country, count(*) OVER (PARTITION BY country, gender, occupation) AS alike
    FROM distinct_rows
)
GROUP BY country
