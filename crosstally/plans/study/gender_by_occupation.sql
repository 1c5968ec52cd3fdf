SELECT nullif(occupation, '') AS occupation, nullif(count(*) FILTER (gender = 0), 0) AS female,
       nullif(count(*) FILTER (gender IS DISTINCT FROM 0), 0) AS male, female + male AS total,
       round((female / total * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS female_pct,
       round((male / total * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS male_pct
FROM coded_responses GROUP BY 1
