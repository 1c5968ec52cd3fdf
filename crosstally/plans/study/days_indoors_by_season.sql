SELECT place, season, 100 * avg((days_indoors = 5)::INT) AS go_out_pct,
       100 * avg((days_indoors = 1)::INT) AS days_1_14_pct,
       100 * avg((days_indoors = 2)::INT) AS days_15_30_pct,
       100 * avg((days_indoors = 3)::INT) AS days_31_60_pct,
       100 * avg((days_indoors = 4)::INT) AS over_2_months_pct
FROM seasons LEFT JOIN current_wave USING (season) GROUP BY ALL
