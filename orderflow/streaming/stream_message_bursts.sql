WITH messages AS (
    SELECT texts[1].message_text AS message_text, created_at, doc_ref,
        created_at >= lag(created_at) OVER (PARTITION BY message_text ORDER BY created_at) + INTERVAL 10 MINUTES
            AS follows_pause
    FROM staging_messages
    WHERE message_text IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY message_text ORDER BY created_at) AS burst
    FROM messages
)
SELECT message_text, min(created_at) AS started_at, max(created_at) AS ended_at,
    count(*) AS message_count, count(DISTINCT doc_ref) AS document_count
FROM numbered
GROUP BY message_text, burst
