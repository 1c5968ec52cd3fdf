SELECT sent_at::DATE AS submitted_date, country, count(*) FILTER (NOT late) AS n,
       count(*) FILTER (late) AS late_count,
       100 * avg(list_position(['No', 'Yes'], treatment) - 1) FILTER (NOT late) AS yes_pct
FROM (
    SELECT *, received_at > sent_at + INTERVAL 168 HOURS AS late
    FROM messages JOIN readable_times USING (submitted)
    WHERE revision = 1 AND NOT withdrawn AND country IS NOT NULL
)
GROUP BY ALL
