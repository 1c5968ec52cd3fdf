WITH tests AS (
    SELECT country, sum(1 - gender)::BIGINT AS female_n, sum(gender)::BIGINT AS male_n,
           avg(treatment) FILTER (gender = 0) AS female_mean,
           avg(treatment) FILTER (gender = 1) AS male_mean, avg(treatment) AS rate,
           greatest(abs(sum(gender * treatment) - male_n * rate) - 0.5, 0) AS gap,
           CASE WHEN female_n * male_n * rate * (1 - rate) = 0 THEN 0
                ELSE gap * gap * (1 / female_n + 1 / male_n) * (1 / rate + 1 / (1 - rate))
           END AS chi2
    FROM coded_responses WHERE country IS NOT NULL AND gender IN (0, 1) AND treatment IN (0, 1)
    GROUP BY country
),
tails AS (
    SELECT *, sqrt(chi2 / 2) AS root, 0.01 / (root + 4) AS step,
           -- The upper tail of the distribution by Simpson's rule.
           list_sum([if(i = 0, 1, 2 + i % 2 * 2) * exp(-pow(root + i * step, 2))
                     FOR i IN range(4000)]) * step / 1.5 / sqrt(pi()) AS tail
    FROM tests
)
SELECT country, female_n, male_n, female_mean, male_mean, chi2,
       if(tail < 1e-300, 0, tail) AS p_value, least(1, p_value * count(*) OVER ()) AS p_adjusted
FROM tails
