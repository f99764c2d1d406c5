SELECT id, uuid, content, inserted_at
FROM $dated_messages
WHERE $trimmed(content) IS NOT NULL
WINDOW same_text AS (PARTITION BY content ORDER BY inserted_at)
QUALIFY lag(inserted_at) OVER same_text >= inserted_at - INTERVAL 60 SECOND
    OR lead(inserted_at) OVER same_text <= inserted_at + INTERVAL 60 SECOND
