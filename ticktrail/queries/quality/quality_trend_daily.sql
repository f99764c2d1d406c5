WITH arrivals AS (
    SELECT inserted_at::DATE AS day, true AS is_message,
        uuid IS NULL OR inserted_at IS NULL AS defective,
        NOT EXISTS (FROM $clean_statuses s WHERE s.message_uuid = m.uuid) AS untracked,
        inserted_at AS dated
    FROM $clean_messages m
    UNION ALL
    SELECT inserted_at::DATE, false, NOT $is_known(status), false, timestamp FROM $clean_statuses
)
SELECT day,
    count(*) FILTER (is_message) AS total_messages,
    count(*) FILTER (NOT is_message) AS total_statuses,
    count(*) FILTER (is_message AND defective) AS missing_required_fields,
    count(*) FILTER (NOT is_message AND defective) AS invalid_statuses,
    count(*) FILTER (untracked) AS messages_without_status,
    count(*) FILTER (dated > TIMESTAMP '2025-01-01') AS future_timestamps,
    100 - 20 * least(missing_required_fields, 1) - 20 * least(invalid_statuses, 1)
        AS data_quality_score
FROM arrivals
GROUP BY day
