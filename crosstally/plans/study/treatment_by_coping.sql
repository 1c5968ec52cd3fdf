SELECT if(coping_struggles = 1, 'Yes', 'No') AS coping_struggles,
       100 * avg(1 - treatment) AS no_pct, 100 * avg(treatment) AS yes_pct
FROM coded_responses WHERE coping_struggles IN (0, 1) AND treatment IN (0, 1) GROUP BY ALL
