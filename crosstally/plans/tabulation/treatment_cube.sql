SELECT world_region, country, gender, season, count(*) AS n, sum(treatment)::BIGINT AS treated,
       100 * avg(treatment) AS yes_pct
FROM coded_responses JOIN countries USING (country)
WHERE treatment IN (0, 1) AND gender IN (0, 1) AND world_region IS NOT NULL
GROUP BY ROLLUP (world_region, country), CUBE (gender, season)
HAVING n > 0
