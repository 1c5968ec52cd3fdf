WITH stats AS (
    SELECT answer AS days_indoors, outcome, avg(value) AS mean, stddev_samp(value) AS std,
           std / sqrt(count(value)) AS sem,
           std / sqrt(count(*) OVER (PARTITION BY outcome)) AS sem_by_groups
    FROM (
        FROM current_wave UNPIVOT INCLUDE NULLS (value FOR outcome IN (
            growing_stress, treatment, mental_health_history, mood_swings, coping_struggles))
    ) w JOIN scales ON question = 'days_indoors' AND code = w.days_indoors
    GROUP BY answer, outcome
)
FROM stats PIVOT (
    first(mean) AS mean, first(std) AS std, first(sem) AS sem, first(sem_by_groups) AS sem_by_groups
    FOR outcome IN (growing_stress, treatment, mental_health_history, mood_swings, coping_struggles)
)
