SELECT id, uuid, direction, inserted_at
FROM $clean_messages m
WHERE NOT EXISTS (FROM $clean_statuses s WHERE s.message_uuid = m.uuid)
