WITH owners AS (SELECT uuid, list(id) AS ids FROM messages_raw WHERE id IS NOT NULL GROUP BY uuid)
SELECT s.id, message_uuid, message_id, list_min(ids) AS expected_message_id
FROM statuses_raw s JOIN owners ON owners.uuid = s.message_uuid
WHERE message_id IS NOT NULL AND NOT list_contains(ids, message_id)
