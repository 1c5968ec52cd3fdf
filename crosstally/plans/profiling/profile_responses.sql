WITH staged AS (
    SELECT 'raw' AS stage, * FROM raw_rows
    UNION ALL SELECT 'distinct', * FROM distinct_rows
    UNION ALL SELECT 'imputed', * FROM imputed_rows
),
sizes AS (
    SELECT stage, count(*) AS size, count(DISTINCT staged) AS different FROM staged GROUP BY stage
),
filled AS (
    SELECT stage, name AS column_name, count(*) AS n
    FROM (UNPIVOT staged ON COLUMNS(* EXCLUDE (stage))) GROUP BY ALL
),
grid AS (
    SELECT unnest(['raw', 'distinct', 'imputed']) AS stage, *
    FROM (SELECT column_name, (row_number() OVER ())::INT AS ordinal FROM (DESCRIBE responses))
)
SELECT grid.*, coalesce(size, 0) AS row_count, coalesce(size - different, 0) AS surplus_rows,
       coalesce(n, 0) AS filled_count, row_count - filled_count AS null_count
FROM grid LEFT JOIN sizes USING (stage) LEFT JOIN filled USING (stage, column_name)
