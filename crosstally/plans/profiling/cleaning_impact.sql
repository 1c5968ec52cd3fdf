WITH counted AS (
    SELECT country, count(*) AS copies,
           self_employed IS NULL AND EXISTS (FROM fill) AS imputed,
           list_position(['No', 'Yes'], treatment) - 1 AS treated,
           list_position(['No', 'Yes'], self_employed) - 1 AS given,
           list_position(['No', 'Yes'], coalesce(self_employed, (FROM fill))) - 1 AS filled
    FROM raw_rows GROUP BY raw_rows, country, self_employed, treatment
)
SELECT country, sum(copies)::BIGINT AS raw_rows, count(*) AS distinct_rows,
       count(*) FILTER (imputed) AS imputed_rows,
       100 * weighted_avg(treated, copies) AS treated_raw_pct,
       100 * avg(treated) AS treated_distinct_pct,
       100 * avg(given) AS self_employed_before_pct, 100 * avg(filled) AS self_employed_after_pct
FROM counted GROUP BY country
