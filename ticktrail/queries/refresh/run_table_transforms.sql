SELECT 'unified_messages' AS table_name, count(*) AS row_count, 58 AS column_count FROM messages_raw
UNION ALL SELECT 'message_status_flat', count(DISTINCT message_uuid), 41 FROM statuses_raw
UNION ALL SELECT 'dq_duplicate_messages', count(*), 2 FROM $dq_duplicate_messages
UNION ALL SELECT 'dq_missing_required_fields', count(*), 18 FROM $dq_missing_required_fields
