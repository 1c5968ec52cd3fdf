WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS response, * FROM raw_rows),
allowed(name, value) AS (
    SELECT question, answer FROM scales
    UNION ALL SELECT 'country', country FROM countries
    UNION ALL SELECT 'submitted', submitted FROM readable_times
),
checked(name, ordinal) AS (
    SELECT question, ordinal FROM questions UNION ALL VALUES ('submitted', 0), ('country', 1.5)
),
faults AS (
    SELECT response, string_agg(name, ',' ORDER BY ordinal) AS faults, count(*)::INT AS fault_count
    FROM (UNPIVOT numbered ON COLUMNS(* EXCLUDE (response)))
    JOIN checked USING (name) ANTI JOIN allowed USING (name, value)
    GROUP BY response
)
SELECT * EXCLUDE (response) FROM numbered JOIN faults USING (response)
