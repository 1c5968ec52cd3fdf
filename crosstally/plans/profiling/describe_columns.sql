WITH counts AS (
    SELECT name AS column_name, value, count(*) AS n
    FROM (UNPIVOT distinct_rows ON COLUMNS(*)) GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS filled_count, count(value) AS distinct_count,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM (SELECT column_name FROM (DESCRIBE responses)) LEFT JOIN counts USING (column_name)
GROUP BY column_name
