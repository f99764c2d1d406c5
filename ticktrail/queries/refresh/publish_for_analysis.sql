SELECT table_name, $readable_time(written)::DATE AS day, count(*) AS row_count,
    count(DISTINCT uuid) AS message_uuids
FROM (
    SELECT unnest(['messages_raw', 'unified_messages']) AS table_name, inserted_at AS written, uuid
    FROM messages_raw
    UNION ALL SELECT 'statuses_raw', timestamp, message_uuid FROM statuses_raw
)
GROUP BY ALL
