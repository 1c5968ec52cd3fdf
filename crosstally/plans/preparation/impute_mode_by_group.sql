WITH modes AS (
    SELECT country, occupation, first(self_employed ORDER BY n DESC, self_employed) AS mode
    FROM (
        SELECT country, occupation, self_employed, count(*) AS n
        FROM distinct_rows WHERE self_employed IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT d.* REPLACE (coalesce(d.self_employed, mode, (FROM fill)) AS self_employed),
       CASE WHEN d.self_employed IS NOT NULL THEN NULL
            WHEN mode IS NOT NULL THEN 'group'
            WHEN EXISTS (FROM fill) THEN 'overall' END AS filled_from
FROM distinct_rows d LEFT JOIN modes USING (country, occupation)
