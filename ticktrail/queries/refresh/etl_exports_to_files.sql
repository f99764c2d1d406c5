WITH messages_raw AS $extract_messages, statuses_raw AS $extract_statuses
SELECT * FROM $unified_cleaned
