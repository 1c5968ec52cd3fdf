SELECT ['Low', 'Medium', 'High'][c.mood_swings] AS mood_swings, answer AS social_weakness,
       100 * avg((c.social_weakness = code)::INT) AS pct
FROM coded_responses c JOIN scales ON question = 'social_weakness'
WHERE c.mood_swings IN (1, 2, 3) AND c.social_weakness IN (1, 2, 3)
GROUP BY ALL
