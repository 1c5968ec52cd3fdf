SELECT file_id,
       array_to_string([name FOR name IN expected IF name NOT IN header], ',') AS missing_columns,
       array_to_string([name FOR name IN expected IF len([f FOR f IN header IF f = name]) > 1], ',')
           AS repeated_columns,
       len([f FOR f IN header IF f NOT IN expected])::INT AS extra_columns,
       usable, data_lines, data_lines - sound_lines AS rejected_lines
FROM (
    SELECT file_id, expected, header, usable, count(*) FILTER (is_data) AS data_lines,
           count(*) FILTER (is_data AND usable AND len(fields) <= len(header)) AS sound_lines
    FROM export_fields JOIN export_headers USING (file_id)
    GROUP BY ALL
)
