SELECT country, 100 * avg(1 - treatment) AS no_pct, 100 * avg(treatment) AS yes_pct
FROM coded_responses WHERE treatment IN (0, 1) AND country NOT IN (FROM markers) GROUP BY country
