SELECT DISTINCT user_addr, inserted_at::DATE AS day
FROM $dated_messages
WHERE direction = 'inbound' AND user_addr IS NOT NULL
