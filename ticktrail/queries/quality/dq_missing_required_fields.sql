SELECT * FROM messages_raw WHERE id IS NULL OR uuid IS NULL OR inserted_at IS NULL
