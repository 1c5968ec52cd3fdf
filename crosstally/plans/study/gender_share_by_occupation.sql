SELECT occupation, nullif(100 * avg(1 - gender), 0) AS female_pct,
       nullif(100 * avg(gender), 0) AS male_pct
FROM current_wave WHERE occupation IS NOT NULL AND gender IS NOT NULL GROUP BY occupation
