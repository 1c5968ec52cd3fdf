WITH cells AS (
    SELECT g.gender, t.treatment, g.n * t.n / sum(t.n) OVER (PARTITION BY g.gender) AS expected,
           (SELECT count(*) FROM current_wave w
            WHERE w.gender = g.gender AND w.treatment = t.treatment) AS observed
    FROM (SELECT gender, count(treatment) AS n FROM current_wave GROUP BY gender) g
    JOIN (SELECT treatment, count(gender) AS n FROM current_wave GROUP BY treatment) t
      ON g.n * t.n > 0 AND g.gender + t.treatment IS NOT NULL
),
test AS (
    SELECT if(count(*) = 4, sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected), 0)
               AS chi2
    FROM cells
),
tails AS (
    SELECT sqrt(chi2 / 2) AS root, 0.01 / (root + 4) AS step,
           -- The upper tail of the distribution by Simpson's rule.
           list_sum([if(i = 0, 1, 2 + i % 2 * 2) * exp(-pow(root + i * step, 2))
                     FOR i IN range(4000)]) * step / 1.5 / sqrt(pi()) AS tail
    FROM test
)
SELECT ['Female', 'Male'][gender + 1] AS gender, avg(treatment) AS mean, count(treatment) AS n,
       stddev_samp(treatment) AS std, std / sqrt(n) AS sem, (SELECT chi2 FROM test) AS chi2,
       (SELECT if(tail < 1e-300, 0, tail) FROM tails) AS p_value
FROM current_wave w WHERE gender IS NOT NULL GROUP BY w.gender
