WITH delivered AS (
    SELECT *, [*COLUMNS(* EXCLUDE (file_id, line_no))] AS form FROM exported_rows
)
SELECT * EXCLUDE (form)
FROM delivered ANTI JOIN (SELECT [*COLUMNS(*)] AS form FROM distinct_rows) USING (form)
QUALIFY row_number() OVER (PARTITION BY form ORDER BY file_id, line_no) = 1
