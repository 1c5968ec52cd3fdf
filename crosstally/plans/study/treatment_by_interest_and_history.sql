SELECT (row_number() OVER (ORDER BY mean DESC NULLS LAST, interaction))::INT AS place, *,
       1.96 * sem AS margin
FROM (
    SELECT CASE work_interest WHEN 1 THEN 'No ' WHEN 2 THEN 'Maybe ' ELSE '' END || 'Interest & '
               || if(family_history = 1, '', 'No ') || 'Family History' AS interaction,
           avg(treatment) AS mean, stddev_samp(treatment) / sqrt(count(treatment)) AS sem
    FROM current_wave GROUP BY interaction
)
