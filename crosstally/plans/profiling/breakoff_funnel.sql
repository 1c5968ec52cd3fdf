WITH cells AS (
    SELECT question, answer,
           max(ordinal) FILTER (answer IS NOT NULL) OVER (PARTITION BY response) AS last_answered
    FROM (
        FROM (SELECT row_number() OVER () AS response, * FROM distinct_rows)
        UNPIVOT INCLUDE NULLS (answer FOR question IN (COLUMNS(* EXCLUDE (response))))
    ) JOIN questions USING (question)
)
SELECT ordinal, question, count(*) FILTER (last_answered >= ordinal) AS reached,
       reached - count(answer) AS skipped, count(*) FILTER (last_answered = ordinal) AS ended
FROM questions LEFT JOIN cells USING (question) GROUP BY ordinal, question
