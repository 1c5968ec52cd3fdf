WITH filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM coded_responses) ON COLUMNS(*)),
columns AS (
    SELECT column_name, (row_number() OVER ())::INT AS ordinal,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' END AS data_type,
           (SELECT count(*) FROM coded_responses) AS row_count
    FROM (DESCRIBE coded_responses)
)
SELECT columns.*, value AS filled_count, row_count - value AS null_count
FROM columns JOIN filled ON name = column_name
