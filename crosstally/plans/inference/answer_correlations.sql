WITH scores AS (
    SELECT question_a, question_b, code_a % 5 AS a, code_b % 5 AS b FROM code_pairs
),
ranked AS (
    SELECT *, (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a,
           (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
    FROM scores
    WINDOW by_a AS (PARTITION BY question_a, question_b ORDER BY a),
           by_b AS (PARTITION BY question_a, question_b ORDER BY b)
)
SELECT question_a, question_b, count(a) AS n, nullif(corr(a, b), 'NaN') AS pearson,
       nullif(corr(rank_a, rank_b), 'NaN') AS spearman
FROM question_pairs NATURAL LEFT JOIN ranked GROUP BY ALL
