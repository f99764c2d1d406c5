SELECT id AS message_id, count(*) AS dup_count FROM messages_raw GROUP BY id HAVING count(*) > 1
