SELECT if(self_employed = 1, 'Yes', 'No') AS self_employed,
       nullif(100 * avg((growing_stress = 2)::INT), 0) AS maybe_pct,
       nullif(100 * avg((growing_stress = 1)::INT), 0) AS no_pct,
       nullif(100 * avg((growing_stress = 3)::INT), 0) AS yes_pct
FROM coded_responses WHERE self_employed IN (0, 1) AND growing_stress IN (1, 2, 3) GROUP BY ALL
