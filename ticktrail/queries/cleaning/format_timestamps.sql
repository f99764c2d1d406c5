WITH parsed AS (
    SELECT * REPLACE (
        $readable_time(raw.timestamp) AS timestamp,
        $readable_time(inserted_at) AS inserted_at,
        $readable_time(updated_at) AS updated_at)
    FROM statuses_raw raw
)
SELECT * REPLACE (
        $time_text(parsed.timestamp) AS timestamp,
        $time_text(inserted_at) AS inserted_at,
        $time_text(updated_at) AS updated_at),
    replace($time_text(parsed.timestamp), ' ', 'T') AS timestamp_iso
FROM parsed
