WITH dated AS (
    SELECT sent_at::DATE AS day FROM distinct_rows JOIN readable_times USING (submitted)
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS submitted_date
    FROM dated
)
SELECT submitted_date, dayname(submitted_date) AS day_name,
       month(submitted_date)::INT AS month_number,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month(submitted_date) % 12 // 3 + 1] AS season,
       count(day) AS n
FROM calendar LEFT JOIN dated ON day = submitted_date
GROUP BY submitted_date
