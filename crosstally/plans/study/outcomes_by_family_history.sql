SELECT if(family_history = 1, 'Family History', 'No Family History') AS family_history,
       avg(coping_struggles) AS coping_struggles_mean, avg(mood_swings) AS mood_swings_mean,
       avg(treatment) AS treatment_mean
FROM current_wave WHERE family_history IS NOT NULL GROUP BY ALL
