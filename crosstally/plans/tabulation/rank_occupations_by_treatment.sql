SELECT row_number() OVER (ORDER BY mean DESC NULLS LAST, occupation) AS place, *
FROM (
    SELECT occupation, count(*) FILTER (treatment IN (0, 1)) AS n,
           count(*) FILTER (treatment = 1) AS treated, treated / nullif(n, 0) AS mean
    FROM coded_responses WHERE occupation IS NOT NULL GROUP BY occupation
)
