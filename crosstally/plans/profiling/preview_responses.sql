SELECT (row_number() OVER (ORDER BY sent_at NULLS LAST, d))::INT AS place, d.*
FROM distinct_rows d LEFT JOIN readable_times USING (submitted)
QUALIFY place <= 5
