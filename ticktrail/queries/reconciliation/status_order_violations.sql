WITH times AS $first_times, stages AS (
    SELECT message_uuid, 'delivered' AS stage, 'sent' AS earlier, delivered_at AS event_time,
        sent_at AS prior_time
    FROM times
    UNION ALL
    SELECT message_uuid, 'read', 'delivered', read_at, delivered_at FROM times
)
SELECT message_uuid,
    stage || CASE WHEN prior_time IS NULL THEN '_without_' ELSE '_before_' END || earlier
        AS violation,
    event_time, prior_time
FROM stages
WHERE event_time IS NOT NULL AND (prior_time IS NULL OR event_time < prior_time)
