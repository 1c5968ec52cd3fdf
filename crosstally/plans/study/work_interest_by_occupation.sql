SELECT occupation, nullif(100 * avg((work_interest = 2)::INT), 0) AS maybe_pct,
       nullif(100 * avg((work_interest = 1)::INT), 0) AS no_pct,
       nullif(100 * avg((work_interest = 3)::INT), 0) AS yes_pct
FROM current_wave WHERE occupation IS NOT NULL AND work_interest IS NOT NULL GROUP BY occupation
