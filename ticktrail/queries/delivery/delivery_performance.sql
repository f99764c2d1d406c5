WITH waits AS (
    SELECT message_uuid, (epoch_us(read_timestamp) - epoch_us(sent_timestamp)) / 1e6 AS wait
    FROM $status_flat_cleaned
)
SELECT inserted_at::DATE AS day, message_type, count(*) AS messages,
    count(*) FILTER (was_sent) AS sent, count(*) FILTER (was_delivered) AS delivered,
    count(*) FILTER (was_read) AS read, count(*) FILTER (was_failed) AS failed,
    sent / messages AS sent_share, delivered / messages AS delivered_share,
    read / messages AS read_share, failed / messages AS failed_share,
    avg(wait) FILTER (wait >= 0) AS mean_seconds_to_read
FROM $flagged_messages m LEFT JOIN waits ON waits.message_uuid = m.uuid
WHERE direction = 'outbound'
GROUP BY day, message_type
