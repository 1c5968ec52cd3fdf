SELECT response_id, revision, message_id,
       * EXCLUDE (response_id, revision, message_id, received_at, withdrawn)
FROM (SELECT DISTINCT ON (response_id) * FROM messages ORDER BY revision DESC, message_id DESC)
WHERE NOT withdrawn
