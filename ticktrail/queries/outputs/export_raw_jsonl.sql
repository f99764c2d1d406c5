SELECT * FROM messages_raw
