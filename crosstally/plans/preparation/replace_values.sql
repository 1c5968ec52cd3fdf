WITH cells AS (
    FROM (SELECT row_number() OVER () AS response, * FROM responses)
    UNPIVOT INCLUDE NULLS (old_text FOR column_name IN (COLUMNS(* EXCLUDE (response))))
),
repaired AS (
    SELECT response, column_name, coalesce(new_text, old_text) AS value,
           count(*) FILTER (new_text <> old_text) OVER (PARTITION BY response) AS changes
    FROM cells LEFT JOIN spelling_fixes USING (column_name, old_text)
)
SELECT * EXCLUDE (response, changes), changes::INT AS cells_changed
FROM repaired PIVOT (
    first(value) FOR column_name IN (
        submitted, gender, country, occupation, self_employed, family_history, treatment,
        days_indoors, growing_stress, changes_habits, mental_health_history, mood_swings,
        coping_struggles, work_interest, social_weakness, mental_health_interview, care_options
    )
)
