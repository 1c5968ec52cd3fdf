WITH counts AS (
    SELECT question, code, coalesce(e.n, 0) AS earlier_n, coalesce(c.n, 0) AS current_n,
           sum(e.n) OVER (PARTITION BY question) AS a, sum(c.n) OVER (PARTITION BY question) AS b,
           (earlier_n + current_n) / (a + b) AS pooled
    FROM scales
    LEFT JOIN (SELECT question, code, count(*) AS n FROM earlier_codes GROUP BY ALL) e
        USING (question, code)
    LEFT JOIN (SELECT question, code, count(*) AS n FROM current_codes GROUP BY ALL) c
        USING (question, code)
)
SELECT question, code, earlier_n, current_n, 100 * earlier_n / a AS earlier_pct,
       100 * current_n / b AS current_pct,
       (current_n / b - earlier_n / a) / nullif(sqrt(pooled * (1 - pooled) * (1 / a + 1 / b)), 0)
           AS z_score
FROM counts
