SELECT * FROM statuses_raw WHERE message_uuid IS NOT NULL
