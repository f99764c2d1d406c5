SELECT message_uuid, sent_at, least(delivered_at, read_at) AS arrived_at,
    failed_at IS NOT NULL AS has_failed
FROM $first_times
WHERE sent_at + INTERVAL 1 HOUR <= TIMESTAMP '2025-01-01'
    AND (arrived_at IS NULL OR arrived_at > sent_at + INTERVAL 1 HOUR)
