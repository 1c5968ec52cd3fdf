FROM (
    SELECT * EXCLUDE (revision, received_at, withdrawn, submitted, country, occupation)
    FROM messages WHERE NOT withdrawn
)
UNPIVOT INCLUDE NULLS (answer FOR question IN (COLUMNS(* EXCLUDE (message_id, response_id))))
