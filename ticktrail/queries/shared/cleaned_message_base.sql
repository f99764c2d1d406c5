SELECT * REPLACE (
    $readable_time(external_timestamp) AS external_timestamp,
    $readable_time(message_inserted_at) AS message_inserted_at,
    $readable_time(message_updated_at) AS message_updated_at,
    $readable_time(msg_last_status_timestamp_raw) AS msg_last_status_timestamp_raw)
FROM $project_messages raw
WHERE raw.message_id IS NOT NULL AND raw.message_inserted_at IS NOT NULL
