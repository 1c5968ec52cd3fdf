WITH counted AS (
    FROM coded_responses WHERE occupation IS NOT NULL AND days_indoors BETWEEN 1 AND 5
),
grid AS (
    SELECT occupation, count(*) AS row_total,
           unnest((SELECT list(DISTINCT days_indoors) FROM counted)) AS days_indoors
    FROM counted GROUP BY occupation
)
SELECT occupation, days_indoors, coalesce(n, 0) AS observed,
       row_total * column_total / sum(n) OVER () AS expected,
       (observed - expected) / sqrt(expected) AS residual
FROM grid
JOIN (SELECT days_indoors, count(*) AS column_total FROM counted GROUP BY ALL) USING (days_indoors)
LEFT JOIN (SELECT occupation, days_indoors, count(*) AS n FROM counted GROUP BY ALL)
    USING (occupation, days_indoors)
