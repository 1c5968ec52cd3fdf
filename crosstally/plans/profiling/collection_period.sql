SELECT min(sent_at) AS first_submitted, max(sent_at) AS last_submitted,
       count(sent_at) AS readable_count, count(*) - count(d.submitted) AS missing_count,
       count(d.submitted) - count(sent_at) AS unreadable_count
FROM distinct_rows d LEFT JOIN readable_times USING (submitted)
