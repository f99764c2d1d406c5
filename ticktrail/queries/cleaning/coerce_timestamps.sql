SELECT * REPLACE (
    $readable_time(external_timestamp) AS external_timestamp,
    $readable_time(last_status_timestamp) AS last_status_timestamp,
    $readable_time(inserted_at) AS inserted_at,
    $readable_time(updated_at) AS updated_at)
FROM messages_raw
