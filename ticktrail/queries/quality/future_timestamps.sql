SELECT * FROM (
    SELECT 'messages' AS source, id, inserted_at AS ts FROM $clean_messages
    UNION ALL
    SELECT 'statuses', id, timestamp FROM $clean_statuses
)
WHERE ts > TIMESTAMP '2025-01-01'
