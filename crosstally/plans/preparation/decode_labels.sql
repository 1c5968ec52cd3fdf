WITH cells AS (
    FROM (SELECT row_number() OVER () AS response, * FROM coded_responses)
    UNPIVOT INCLUDE NULLS (
        code FOR question
        IN (COLUMNS(* EXCLUDE (response, submitted, country, occupation, day_name, season)))
    )
),
labels AS (SELECT question, code, min(display_label) AS label FROM codebook GROUP BY ALL),
decoded AS (
    SELECT response, submitted, country, occupation, day_name, season,
           list(label ORDER BY ordinal) AS a
    FROM cells JOIN questions USING (question) LEFT JOIN labels USING (question, code)
    GROUP BY ALL
)
SELECT submitted, a[1] AS gender, country, occupation, a[2] AS self_employed,
       a[3] AS family_history, a[4] AS treatment, a[5] AS days_indoors, a[6] AS growing_stress,
       a[7] AS changes_habits, a[8] AS mental_health_history, a[9] AS mood_swings,
       a[10] AS coping_struggles, a[11] AS work_interest, a[12] AS social_weakness,
       a[13] AS mental_health_interview, a[14] AS care_options, day_name, season
FROM decoded
