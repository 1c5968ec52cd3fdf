SELECT window_start, days_indoors, count(*) AS n, avg(stress) AS mean,
       stddev_samp(stress) / sqrt(count(*)) AS sem
FROM (
    SELECT sent_at::DATE - unnest(range(7))::INT AS window_start, days_indoors,
           list_position(['No', 'Maybe', 'Yes'], growing_stress) AS stress
    FROM messages JOIN readable_times USING (submitted)
    JOIN scales ON question = 'days_indoors' AND answer = days_indoors
    WHERE revision = 1 AND NOT withdrawn AND stress IS NOT NULL
)
GROUP BY ALL
