SELECT message_uuid, count(*) AS status_rows, min(timestamp) AS first_time,
    max(timestamp) AS last_time,
    EXISTS (FROM messages_raw m WHERE m.uuid = s.message_uuid) AS dropped_by_cleaning
FROM $clean_statuses s
WHERE NOT EXISTS (FROM $clean_messages m WHERE m.uuid = s.message_uuid)
GROUP BY message_uuid
