WITH cells AS (
    SELECT exposure, country, occupation, count(*) AS m, sum(x * treatment) AS a,
           sum(x * (1 - treatment)) AS b, sum((1 - x) * treatment) AS c,
           sum((1 - x) * (1 - treatment)) AS d
    FROM coded_responses
    UNPIVOT (x FOR exposure IN (gender, self_employed, family_history, coping_struggles))
    WHERE country IS NOT NULL AND occupation IS NOT NULL AND x IN (0, 1) AND treatment IN (0, 1)
    GROUP BY ALL
),
exposures AS (
    SELECT unnest(['gender', 'self_employed', 'family_history', 'coping_struggles']) AS exposure
)
SELECT exposure, coalesce(sum(m), 0)::BIGINT AS n, count(m) AS strata,
       sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_ratio,
       sum(a * d / m) / nullif(sum(b * c / m), 0) AS adjusted_ratio
FROM exposures LEFT JOIN cells USING (exposure) GROUP BY exposure
