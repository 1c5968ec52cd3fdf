WITH counts AS (
    SELECT column_name, category, count(*) AS n
    FROM distinct_rows
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(* EXCLUDE (submitted))))
    GROUP BY ALL
)
SELECT counts.*, list_contains(answers, category) AS on_scale
FROM counts LEFT JOIN questions ON question = column_name
