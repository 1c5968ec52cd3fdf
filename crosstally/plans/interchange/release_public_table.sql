WITH placed AS (
    SELECT year(submitted)::INT AS year_number, world_region, country, occupation,
           CASE WHEN COLUMNS('^(gender|self_employed|family_history|treatment|coping_struggles)$')
                     IN (0, 1)
                THEN COLUMNS('^(gender|self_employed|family_history|treatment|coping_struggles)$')
           END,
           CASE WHEN days_indoors BETWEEN 1 AND 5 THEN days_indoors END AS days_indoors,
           CASE WHEN COLUMNS('^(growing|changes|mental|mood|work|social|care)_') BETWEEN 1 AND 3
                THEN COLUMNS('^(growing|changes|mental|mood|work|social|care)_')
           END
    FROM coded_responses LEFT JOIN countries USING (country)
),
level_0 AS (
    SELECT *, count(*) OVER (PARTITION BY year_number, gender, country, occupation) >= 5 AS at_0
    FROM placed
),
level_1 AS (
    SELECT *, count(*) OVER (PARTITION BY at_0, year_number, gender, country) >= 5 AS at_1
    FROM level_0
),
level_2 AS (
    SELECT *, count(*) OVER (PARTITION BY at_1, year_number, gender, world_region) >= 5 AS at_2
    FROM level_1
)
SELECT (3 - at_0::INT - at_1::INT - at_2::INT)::INT AS mask_level,
       if(at_2, year_number, NULL) AS year_number, if(at_2, gender, NULL) AS gender,
       if(at_2, world_region, NULL) AS world_region, if(at_1, country, NULL) AS country,
       if(at_0, occupation, NULL) AS occupation,
       self_employed, family_history, treatment, days_indoors, growing_stress, changes_habits,
       mental_health_history, mood_swings, coping_struggles, work_interest, social_weakness,
       mental_health_interview, care_options
FROM level_2 QUALIFY count(*) OVER (PARTITION BY at_2) >= 5
