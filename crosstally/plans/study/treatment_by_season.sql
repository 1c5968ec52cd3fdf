SELECT place, season, 100 * avg(1 - treatment) AS no_pct, 100 * avg(treatment) AS yes_pct
FROM seasons LEFT JOIN current_wave USING (season) GROUP BY ALL
