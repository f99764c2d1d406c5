SELECT table_name, true AS ok, row_count, NULL::VARCHAR AS error
FROM (
    SELECT 'messages_raw' AS table_name, count(*) AS row_count FROM messages_raw
    UNION ALL SELECT 'statuses_raw', count(*) FROM statuses_raw
    UNION ALL SELECT 'unified_messages', count(*) FROM $clean_messages
    UNION ALL SELECT 'message_status_flat', count(*) FROM $status_counts_pivot
    UNION ALL SELECT 'duplicates', count(*) FROM $detect_duplicates
)
