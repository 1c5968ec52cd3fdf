WITH counts AS (
    SELECT breakdown, question, label, code, count(*) AS n
    FROM earlier_codes UNPIVOT (label FOR breakdown IN (country, season, day_name)) GROUP BY ALL
),
cells AS (
    SELECT *, row_total * column_total / total AS expected, abs(coalesce(n, 0) - expected) AS gap
    FROM (SELECT breakdown, question, sum(n) AS total FROM counts GROUP BY ALL)
    NATURAL JOIN (SELECT breakdown, question, label, sum(n) AS row_total FROM counts GROUP BY ALL)
    NATURAL JOIN (SELECT breakdown, question, code, sum(n) AS column_total FROM counts GROUP BY ALL)
    NATURAL LEFT JOIN counts
),
tests AS (
    SELECT breakdown, question, max(total)::BIGINT AS size, count(DISTINCT label) AS height,
           count(DISTINCT code) AS width, ((height - 1) * (width - 1))::INT AS dof,
           sum(gap * gap / expected) AS plain,
           CASE dof WHEN 0 THEN 0 WHEN 1 THEN sum(pow(greatest(gap - 0.5, 0), 2) / expected)
                    ELSE plain END AS chi2,
           sqrt(chi2 / 2) AS root, 0.01 / (root + 4) AS step
    FROM cells GROUP BY breakdown, question
),
-- The upper tail of the distribution by Simpson's rule.
tails AS (
    SELECT *, list_sum([if(i = 0, 1, 2 + i % 2 * 2) * exp((dof - 1) * ln(root + i * step)
                        - pow(root + i * step, 2) - lgamma(dof / 2))
                        FOR i IN range(if(chi2 > 0, 16000, 0))]) * step / 1.5 AS tail
    FROM tests
)
SELECT breakdown, question, size AS n, dof, chi2,
       if(tail < 1e-300, 0, coalesce(tail, 1)) AS p_value,
       CASE WHEN dof > 0 THEN sqrt(plain / size / (least(height, width) - 1)) END AS cramers_v
FROM tails
