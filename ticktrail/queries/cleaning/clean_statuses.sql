SELECT * REPLACE (
    $readable_time(raw.timestamp) AS timestamp,
    $readable_time(inserted_at) AS inserted_at,
    $readable_time(updated_at) AS updated_at)
FROM statuses_raw raw
WHERE raw.message_uuid IS NOT NULL AND raw.status IS NOT NULL AND raw.timestamp IS NOT NULL
