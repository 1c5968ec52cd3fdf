WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
), windows AS (
    SELECT doc_id, place, md5_number(bytes[place + 1 : place + 200]) AS content
    FROM (SELECT doc_id, bytes, unnest(range(n_bytes - 199)) AS place FROM texts)
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), gaps AS (
    -- What stays lies between the end of one repeat and the next repeat or the end of the text.
    SELECT doc_id, lag(place + 200, 1, 0) OVER (PARTITION BY doc_id ORDER BY place) AS since, place
    FROM (FROM repeats UNION ALL SELECT doc_id, n_bytes FROM texts)
    QUALIFY since < place OR since = 0 OR place = max(place) OVER (PARTITION BY doc_id)
)
SELECT doc_id, n_bytes, (n_bytes - sum(place - since))::BIGINT AS n_removed,
    count(*) - 1 AS n_spans,
    sha256(unhex(string_agg(hex(bytes[since + 1 : place]), '' ORDER BY place))) AS kept_sha256
FROM texts JOIN gaps USING (doc_id)
GROUP BY doc_id, n_bytes
