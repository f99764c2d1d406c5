WITH records AS (
    SELECT id, $trimmed(m.uuid) AS uuid, $trimmed(message_type) AS message_type,
        $trimmed(content) AS content, $trimmed(author_type) AS author_type,
        $trimmed(direction) AS direction, $trimmed(external_id) AS external_id,
        $time_text(external_timestamp) AS external_timestamp,
        $time_text(inserted_at) AS inserted_at, $time_text(updated_at) AS updated_at,
        sent, delivered, read, failed, deleted
    FROM $clean_messages m LEFT JOIN $status_counts_pivot c ON c.message_uuid = m.uuid
)
SELECT *, nullif(concat_ws(',',
    CASE WHEN NOT $is_message_type(message_type) THEN 'message_type' END,
    CASE WHEN NOT $is_author_type(author_type) THEN 'author_type' END,
    CASE WHEN direction NOT IN ('inbound', 'outbound') THEN 'direction' END), '') AS errors
FROM records
