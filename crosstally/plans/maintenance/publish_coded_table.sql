SELECT year(submitted)::INT AS year_number, month(submitted)::INT AS month_number,
       count(*) AS row_count, min(submitted) AS first_submitted, max(submitted) AS last_submitted
FROM coded_responses GROUP BY ALL
