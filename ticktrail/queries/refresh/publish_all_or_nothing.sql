WITH first_day AS $publish_tables, next_day AS (
    WITH later_messages AS $all_messages, later_statuses AS $all_statuses,
        messages_raw AS (FROM later_messages), statuses_raw AS (FROM later_statuses)
    SELECT * FROM $publish_tables
), republished AS (
    SELECT table_name, row_count FROM next_day WHERE table_name <> 'statuses_raw'
    UNION ALL SELECT table_name, row_count FROM first_day WHERE table_name = 'statuses_raw'
)
SELECT 1 AS attempt, table_name, true AS replaced, row_count FROM first_day
UNION ALL SELECT 2, table_name, table_name <> 'statuses_raw', row_count FROM republished
UNION ALL SELECT 3, table_name, false, row_count FROM republished
    WHERE table_name <> 'message_status_flat'
UNION ALL SELECT 3, 'message_status_flat', true, count(DISTINCT message_uuid) FROM statuses_raw
