WITH later_messages AS $all_messages, later_statuses AS $all_statuses,
    messages_raw AS (FROM later_messages), statuses_raw AS (FROM later_statuses)
SELECT $readable_time(message_inserted_at)::DATE AS message_day, message_id, message_uuid,
    sent, delivered, read, failed, deleted,
    sent_timestamp, delivered_timestamp, read_timestamp, failed_timestamp, deleted_timestamp
FROM $unified_raw
