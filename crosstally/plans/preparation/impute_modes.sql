WITH cells AS (
    FROM (SELECT row_number() OVER () AS response, * FROM distinct_rows)
    UNPIVOT INCLUDE NULLS (
        answer FOR question IN (COLUMNS(* EXCLUDE (response, submitted, country, occupation)))
    )
),
modes AS (
    SELECT question, first(answer ORDER BY n DESC, answer) AS mode
    FROM (SELECT question, answer, count(*) AS n FROM cells WHERE answer IS NOT NULL GROUP BY ALL)
    GROUP BY question
),
filled AS (
    SELECT response, submitted, country, occupation,
           list(coalesce(answer, mode) ORDER BY ordinal) AS a,
           count(mode) FILTER (answer IS NULL)::INT AS cells_filled
    FROM cells JOIN questions USING (question) LEFT JOIN modes USING (question)
    GROUP BY ALL
)
SELECT submitted, a[1] AS gender, country, occupation, a[2] AS self_employed,
       a[3] AS family_history, a[4] AS treatment, a[5] AS days_indoors, a[6] AS growing_stress,
       a[7] AS changes_habits, a[8] AS mental_health_history, a[9] AS mood_swings,
       a[10] AS coping_struggles, a[11] AS work_interest, a[12] AS social_weakness,
       a[13] AS mental_health_interview, a[14] AS care_options, cells_filled
FROM filled
