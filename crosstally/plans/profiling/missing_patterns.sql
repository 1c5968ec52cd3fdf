WITH gaps AS (
    SELECT [*COLUMNS(*)] AS cells, [name FOR name IN cells IF name IS NOT NULL] AS names
    FROM (SELECT CASE WHEN COLUMNS(*) IS NULL THEN alias(COLUMNS(*)) END FROM distinct_rows)
)
SELECT array_to_string(names, ',') AS missing_columns, len(names)::INT AS missing_count,
       count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM gaps GROUP BY names
