SELECT (row_number() OVER (ORDER BY submitted NULLS LAST, c))::INT AS place, c.*
FROM coded_responses c
QUALIFY place <= 5
