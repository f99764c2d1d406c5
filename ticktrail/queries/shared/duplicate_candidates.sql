WITH candidates AS (
    SELECT *, coalesce(inserted_at, TIMESTAMP '2025-01-01') AS stamped
    FROM $clean_messages
    WHERE $trimmed(content) IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY content) > 1
), records AS (
    SELECT id, $trimmed(c.content) AS content, $time_text(stamped) AS inserted_at,
        CASE WHEN c.uuid IS NULL THEN 'unknown-uuid' ELSE $trimmed(c.uuid) END AS uuid,
        CASE WHEN c.direction IS NULL THEN 'unknown' ELSE $trimmed(c.direction) END AS direction,
        sha256(c.content) AS duplicate_group
    FROM candidates c
)
SELECT *, nullif(concat_ws(',',
    CASE WHEN uuid IS NULL THEN 'uuid' END,
    CASE WHEN direction IS NULL OR direction NOT IN ('inbound', 'outbound')
        THEN 'direction' END), '') AS errors
FROM records
