WITH messages AS (
    SELECT uuid AS message_uuid, max(id) AS message_id
    FROM $clean_messages
    WHERE uuid IS NOT NULL
    GROUP BY uuid
)
SELECT message_uuid, messages.message_id,
    first(status ORDER BY timestamp DESC, id DESC NULLS LAST, status DESC) AS current_status,
    max(timestamp) AS status_time, count(status) AS status_events
FROM messages LEFT JOIN (FROM $dated_statuses WHERE $is_known(status)) USING (message_uuid)
GROUP BY message_uuid, messages.message_id
