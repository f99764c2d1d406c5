WITH later_messages AS $all_messages, later_statuses AS $all_statuses,
    messages_raw AS (FROM later_messages), statuses_raw AS (FROM later_statuses)
SELECT table_name, row_count FROM $run_table_transforms
UNION ALL SELECT 'messages_raw', count(*) FROM messages_raw
UNION ALL SELECT 'statuses_raw', count(*) FROM statuses_raw
UNION ALL SELECT 'duplicates', count(*) FROM $detect_duplicates
