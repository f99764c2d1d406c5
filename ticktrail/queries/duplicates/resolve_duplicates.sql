SELECT id, uuid, content, inserted_at,
    CASE WHEN $trimmed(content) IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY content) - 1 END
        AS removed
FROM $clean_messages
QUALIFY $trimmed(content) IS NULL OR row_number() OVER (
    PARTITION BY content ORDER BY inserted_at NULLS LAST, id, uuid NULLS FIRST) = 1
