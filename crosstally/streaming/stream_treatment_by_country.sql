SELECT country, count(*) FILTER (treatment = 'No') AS no_count,
       count(*) FILTER (treatment = 'Yes') AS yes_count,
       100 * no_count / count(*) AS no_pct, 100 * yes_count / count(*) AS yes_pct
FROM (SELECT DISTINCT ON (response_id) * FROM messages ORDER BY revision DESC, message_id DESC)
WHERE NOT withdrawn AND treatment IN ('No', 'Yes') AND country IS NOT NULL
GROUP BY country
