SELECT country, count(*) FILTER (day_name = 'Monday') AS monday,
       count(*) FILTER (day_name = 'Tuesday') AS tuesday,
       count(*) FILTER (day_name = 'Wednesday') AS wednesday,
       count(*) FILTER (day_name = 'Thursday') AS thursday,
       count(*) FILTER (day_name = 'Friday') AS friday,
       count(*) FILTER (day_name = 'Saturday') AS saturday,
       count(*) FILTER (day_name = 'Sunday') AS sunday,
       monday + tuesday + wednesday + thursday + friday + saturday + sunday AS total
FROM coded_responses WHERE country IS NOT NULL GROUP BY country HAVING total > 0
