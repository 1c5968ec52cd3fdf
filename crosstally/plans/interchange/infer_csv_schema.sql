WITH cells AS (
    UNPIVOT (SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM coded_responses)
    ON COLUMNS(*) INTO NAME column_name VALUE value
),
names AS (
    SELECT column_name, (row_number() OVER ())::INT AS ordinal FROM (DESCRIBE coded_responses)
)
SELECT column_name, ordinal,
       CASE WHEN count(value) = 0 THEN 'text'
            WHEN bool_and(value SIMILAR TO '[+-]?\d+') THEN 'integer'
            WHEN bool_and(value SIMILAR TO '[\d.eE+-]+' AND try_cast(value AS DOUBLE) IS NOT NULL)
                THEN 'decimal'
            WHEN bool_and(value SIMILAR TO '[\d-]+[ T]\d+:[\d:.]+'
                          AND try_cast(value AS TIMESTAMP) IS NOT NULL) THEN 'timestamp'
            ELSE 'text' END AS kind,
       count(value) AS filled_count
FROM names LEFT JOIN cells USING (column_name)
GROUP BY ALL
