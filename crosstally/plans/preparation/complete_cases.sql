SELECT country, occupation, * EXCLUDE (submitted, country, occupation, day_name, season)
FROM coded_responses
WHERE country IS NOT NULL AND occupation IS NOT NULL AND days_indoors BETWEEN 1 AND 5
  AND COLUMNS(['gender', 'self_employed', 'family_history', 'treatment', 'coping_struggles'])
      IN (0, 1)
  AND COLUMNS(['growing_stress', 'changes_habits', 'mental_health_history', 'mood_swings',
               'work_interest', 'social_weakness', 'mental_health_interview', 'care_options'])
      IN (1, 2, 3)
