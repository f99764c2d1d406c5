WITH latest AS (
    SELECT message_uuid, status,
        max(timestamp) AS latest_timestamp,
        $latest_raw_value(inserted_at) AS latest_inserted_at,
        $latest_raw_value(updated_at) AS latest_updated_at,
        $latest_raw_value(uuid) AS latest_uuid,
        $latest_raw_value(id) AS latest_id,
        $latest_raw_value(message_id) AS latest_message_id,
        $latest_raw_value(number_id) AS latest_number_id
    FROM statuses_raw
    GROUP BY message_uuid, status
), wide AS (
    PIVOT latest
    ON status IN ('sent', 'delivered', 'read', 'failed', 'deleted')
    USING max(latest_timestamp) AS timestamp, max(latest_inserted_at) AS inserted_at,
        max(latest_updated_at) AS updated_at, max(latest_uuid) AS status_uuid,
        max(latest_id) AS status_id, max(latest_message_id) AS status_message_id,
        max(latest_number_id) AS status_number_id
    GROUP BY message_uuid
)
SELECT * FROM $status_counts_conditional JOIN wide USING (message_uuid)
