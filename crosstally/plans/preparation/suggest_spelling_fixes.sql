WITH proper(column_name, new_text) AS (
    SELECT question, answer FROM codebook UNION ALL SELECT 'country', country FROM countries
),
found AS (
    SELECT name AS column_name, value AS old_text, count(*) AS n
    FROM (UNPIVOT raw_rows ON COLUMNS(* EXCLUDE (submitted, occupation))) GROUP BY ALL
),
closest AS (
    -- Edits are counted in bytes here, so each character is first given a one-byte stand-in.
    SELECT column_name, old_text, new_text, n,
           '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$' AS outer_space,
           string_split(lower(regexp_replace(old_text, outer_space, '', 'g')), '') AS a,
           string_split(lower(regexp_replace(new_text, outer_space, '', 'g')), '') AS b,
           levenshtein(array_to_string([chr(coalesce(list_position(b, c), 127)) FOR c IN a], ''),
                       array_to_string([chr(list_position(b, c)) FOR c IN b], '')) AS edits
    FROM found ANTI JOIN spelling_fixes USING (column_name, old_text)
    JOIN proper USING (column_name)
    WHERE (column_name, old_text) NOT IN (FROM proper) AND edits <= (len(b) >= 4)::INT
    QUALIFY count(*) OVER (PARTITION BY column_name, old_text ORDER BY edits) = 1
)
SELECT column_name, old_text, new_text, n FROM closest
