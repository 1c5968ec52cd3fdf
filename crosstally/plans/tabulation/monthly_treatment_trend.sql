WITH months AS (
    SELECT country, date_trunc('month', submitted)::DATE AS month_start, count(*) AS n,
           sum(treatment)::BIGINT AS treated, 100 * avg(treatment) AS yes_pct
    FROM coded_responses
    WHERE country IS NOT NULL AND submitted IS NOT NULL AND treatment IN (0, 1)
    GROUP BY ALL
)
SELECT *,
       (SELECT 100 * sum(treated) / sum(n) FROM months o
        WHERE o.country = m.country
          AND date_diff('month', o.month_start, m.month_start) BETWEEN 0 AND 2) AS rolling_pct,
       (SELECT yes_pct FROM months o
        WHERE o.country = m.country
          AND date_diff('month', o.month_start, m.month_start) = 12) AS prior_year_pct
FROM months m
