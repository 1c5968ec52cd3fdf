-- The views that the DuckDB statements beside the queries have in common.
WITH questions(ordinal, question, first_code, answers) AS (
    VALUES
        (1, 'gender', 0, ['Female', 'Male']),
        (2, 'self_employed', 0, ['No', 'Yes']),
        (3, 'family_history', 0, ['No', 'Yes']),
        (4, 'treatment', 0, ['No', 'Yes']),
        (5, 'days_indoors', 1,
            ['1-14 days', '15-30 days', '31-60 days', 'More than 2 months', 'Go out Every day']),
        (6, 'growing_stress', 1, ['No', 'Maybe', 'Yes']),
        (7, 'changes_habits', 1, ['No', 'Maybe', 'Yes']),
        (8, 'mental_health_history', 1, ['No', 'Maybe', 'Yes']),
        (9, 'mood_swings', 1, ['Low', 'Medium', 'High']),
        (10, 'coping_struggles', 0, ['No', 'Yes']),
        (11, 'work_interest', 1, ['No', 'Maybe', 'Yes']),
        (12, 'social_weakness', 1, ['No', 'Maybe', 'Yes']),
        (13, 'mental_health_interview', 1, ['No', 'Maybe', 'Yes']),
        (14, 'care_options', 1, ['No', 'Not sure', 'Yes'])
),
scales AS (
    SELECT ordinal, question, unnest(answers) AS answer,
           (first_code + unnest(range(len(answers))))::INT AS code
    FROM questions
),
question_pairs AS (
    SELECT a.question AS question_a, b.question AS question_b
    FROM questions a JOIN questions b ON a.ordinal < b.ordinal
),
outcomes(outcome) AS (
    VALUES ('growing_stress'), ('treatment'), ('mental_health_history'), ('mood_swings'),
           ('coping_struggles')
),
seasons(place, season) AS (VALUES (1, 'Spring'), (2, 'Summer'), (3, 'Autumn'), (4, 'Winter')),
markers AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                   '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'])
),
raw_rows AS (
    SELECT CASE WHEN COLUMNS(*) NOT IN (FROM markers) THEN COLUMNS(*) END FROM responses
),
distinct_rows AS (SELECT DISTINCT * FROM raw_rows),
fill AS (
    SELECT self_employed FROM distinct_rows WHERE self_employed IS NOT NULL
    GROUP BY self_employed ORDER BY count(*) DESC, self_employed LIMIT 1
),
imputed_rows AS (
    SELECT * REPLACE (coalesce(self_employed, (FROM fill)) AS self_employed) FROM distinct_rows
),
messages AS (
    SELECT DISTINCT CASE WHEN COLUMNS(*)::VARCHAR NOT IN (FROM markers) THEN COLUMNS(*) END
    FROM response_feed
),
readable_times AS (
    SELECT submitted, try_strptime(submitted, '%m/%d/%Y %H:%M') AS sent_at,
           CASE WHEN month(sent_at) BETWEEN 3 AND 5 THEN 'Spring'
                WHEN month(sent_at) BETWEEN 6 AND 8 THEN 'Summer'
                WHEN month(sent_at) BETWEEN 9 AND 11 THEN 'Autumn'
                ELSE 'Winter' END AS season
    FROM (SELECT submitted FROM responses UNION SELECT submitted FROM response_feed)
    WHERE regexp_full_match(submitted, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') AND year(sent_at) > 0
),
encoded_forms AS (
    SELECT origin, sent_at AS submitted,
           list_position(['Female', 'Male'], gender) - 1 AS gender,
           country, occupation,
           list_position(['No', 'Yes'], coalesce(self_employed, (FROM fill))) - 1 AS self_employed,
           list_position(['No', 'Yes'], family_history) - 1 AS family_history,
           list_position(['No', 'Yes'], treatment) - 1 AS treatment,
           list_position((SELECT answers FROM questions WHERE question = 'days_indoors'),
                         days_indoors) AS days_indoors,
           list_position(['No', 'Maybe', 'Yes'], growing_stress) AS growing_stress,
           list_position(['No', 'Maybe', 'Yes'], changes_habits) AS changes_habits,
           list_position(['No', 'Maybe', 'Yes'], mental_health_history) AS mental_health_history,
           list_position(['Low', 'Medium', 'High'], mood_swings) AS mood_swings,
           list_position(['No', 'Yes'], coping_struggles) - 1 AS coping_struggles,
           list_position(['No', 'Maybe', 'Yes'], work_interest) AS work_interest,
           list_position(['No', 'Maybe', 'Yes'], social_weakness) AS social_weakness,
           list_position(['No', 'Maybe', 'Yes'], mental_health_interview)
               AS mental_health_interview,
           list_position(['No', 'Not sure', 'Yes'], care_options) AS care_options,
           dayname(sent_at) AS day_name, coalesce(season, 'Winter') AS season
    FROM (
        SELECT 'export' AS origin, * FROM distinct_rows
        UNION ALL
        SELECT DISTINCT 'feed',
               * EXCLUDE (message_id, response_id, revision, received_at, withdrawn)
        FROM messages WHERE NOT withdrawn
    ) LEFT JOIN readable_times USING (submitted)
),
current_wave AS (SELECT * EXCLUDE (origin) FROM encoded_forms WHERE origin = 'export'),
current_codes AS (
    SELECT country, question, code
    FROM (UNPIVOT current_wave
          ON COLUMNS(* EXCLUDE (submitted, country, occupation, day_name, season))
          INTO NAME question VALUE code)
),
-- One row per encoded response and question that it answers on the scale.
earlier_codes AS MATERIALIZED (
    FROM (UNPIVOT (SELECT row_number() OVER () AS response, * FROM coded_responses)
          ON COLUMNS(* EXCLUDE (response, submitted, country, occupation, day_name, season))
          INTO NAME question VALUE code)
    JOIN scales USING (question, code)
),
code_pairs AS (
    SELECT response, a.question AS question_a, b.question AS question_b,
           a.code AS code_a, b.code AS code_b
    FROM earlier_codes a JOIN earlier_codes b USING (response)
    WHERE a.ordinal < b.ordinal
),
-- The fields of each export line, or null if the pieces that look like fields do not cover it.
export_fields AS (
    SELECT file_id, line_no, line_no > 1 AND line_text <> '' AS is_data,
           CASE WHEN array_to_string(pieces, '') = nullif(line, ',') THEN
               [CASE WHEN piece[1] = '"' THEN replace(piece[2:-3], '""', '"') ELSE piece[:-2] END
                FOR piece IN pieces]
           END AS fields
    FROM (
        SELECT *,
               if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text) || ','
                   AS line,
               regexp_extract_all(line, '("([^"]|"")*"|[^",][^,]*)?,') AS pieces
        FROM export_lines
    )
),
header_names AS (
    SELECT ['Timestamp', 'Gender', 'Country', 'Occupation', 'self_employed', 'family_history',
            'treatment', 'Days_Indoors', 'Growing_Stress', 'Changes_Habits',
            'Mental_Health_History', 'Mood_Swings', 'Coping_Struggles', 'Work_Interest',
            'Social_Weakness', 'mental_health_interview', 'care_options'] AS expected
),
export_headers AS (
    SELECT *,
           list_bool_and([len([f FOR f IN header IF f = name]) = 1 FOR name IN expected]) AS usable
    FROM (
        SELECT file_id, (FROM header_names) AS expected,
               coalesce(any_value(fields) FILTER (line_no = 1), []) AS header
        FROM export_fields GROUP BY file_id
    )
),
exported_rows(file_id, line_no, submitted, gender, country, occupation, self_employed,
              family_history, treatment, days_indoors, growing_stress, changes_habits,
              mental_health_history, mood_swings, coping_struggles, work_interest, social_weakness,
              mental_health_interview, care_options) AS (
    SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN (FROM markers) THEN COLUMNS(*) END
    FROM (
        SELECT file_id, line_no, v[1], v[2], v[3], v[4], v[5], v[6], v[7], v[8], v[9], v[10], v[11],
               v[12], v[13], v[14], v[15], v[16], v[17]
        FROM (
            SELECT *, [fields[list_position(header, name)] FOR name IN expected] AS v
            FROM export_fields JOIN export_headers USING (file_id)
            WHERE usable AND is_data AND len(fields) <= len(header)
        )
    )
)
