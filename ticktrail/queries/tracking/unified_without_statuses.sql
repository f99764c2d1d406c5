WITH no_statuses AS (FROM $clean_statuses LIMIT 0), statuses_raw AS (FROM no_statuses)
SELECT * REPLACE (
    0::BIGINT AS sent, 0::BIGINT AS delivered, 0::BIGINT AS read, 0::BIGINT AS failed,
    0::BIGINT AS deleted)
FROM $cleaned_message_base LEFT JOIN $status_flat_raw USING (message_uuid)
