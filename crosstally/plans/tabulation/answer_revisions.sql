WITH versions AS (
    SELECT * EXCLUDE (message_id, revision, received_at, submitted, country, occupation),
           row_number() OVER (PARTITION BY response_id, withdrawn
                              ORDER BY revision, message_id) = 1 AS is_first,
           row_number() OVER (PARTITION BY response_id
                              ORDER BY revision DESC, message_id DESC) = 1 AS is_final
    FROM messages
),
cells AS (
    FROM versions UNPIVOT INCLUDE NULLS (
        answer FOR question IN (COLUMNS(* EXCLUDE (response_id, withdrawn, is_first, is_final)))
    )
    WHERE NOT withdrawn
)
SELECT question, a.answer AS first_answer, b.answer AS final_answer, count(*) AS n
FROM cells a JOIN cells b USING (response_id, question)
WHERE a.is_first AND b.is_final AND a.answer IS DISTINCT FROM b.answer
GROUP BY ALL
