WITH counts AS (
    SELECT question_a, question_b, code_a, code_b, count(*) AS n FROM code_pairs GROUP BY ALL
),
cells AS (
    SELECT *, row_total * column_total / total AS expected, abs(coalesce(n, 0) - expected) AS gap
    FROM (SELECT question_a, question_b, sum(n) AS total FROM counts GROUP BY ALL)
    NATURAL JOIN (
        SELECT question_a, question_b, code_a, sum(n) AS row_total FROM counts GROUP BY ALL
    )
    NATURAL JOIN (
        SELECT question_a, question_b, code_b, sum(n) AS column_total FROM counts GROUP BY ALL
    )
    NATURAL LEFT JOIN counts
),
tests AS (
    SELECT question_a, question_b, coalesce(max(total), 0)::BIGINT AS size,
           count(DISTINCT code_a) AS height, count(DISTINCT code_b) AS width,
           if(size = 0, 0, (height - 1) * (width - 1))::INT AS dof,
           sum(gap * gap / expected) AS plain,
           CASE dof WHEN 0 THEN 0 WHEN 1 THEN sum(pow(greatest(gap - 0.5, 0), 2) / expected)
                    ELSE plain END AS chi2,
           sqrt(chi2 / 2) AS root, 0.01 / (root + 4) AS step
    FROM question_pairs NATURAL LEFT JOIN cells GROUP BY question_a, question_b
),
-- The upper tail of the distribution by Simpson's rule.
tails AS (
    SELECT *, list_sum([if(i = 0, 1, 2 + i % 2 * 2) * pow(root + i * step, dof - 1)
                        * exp(-pow(root + i * step, 2)) FOR i IN range(if(dof > 0, 4000, 0))])
                  * step / 1.5 / gamma(nullif(dof, 0) / 2) AS tail
    FROM tests
)
SELECT question_a, question_b, size AS n, dof, chi2,
       if(tail < 1e-300, 0, coalesce(tail, 1)) AS p_value,
       CASE WHEN dof > 0 THEN sqrt(plain / size / (least(height, width) - 1)) END AS cramers_v
FROM tails
