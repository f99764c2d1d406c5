SELECT m.id, m.uuid, message_type, content, author_type, direction, external_id,
    external_timestamp, m.inserted_at, m.updated_at, sent, delivered, read, failed, deleted,
    s.status, s.uuid AS status_uuid, s.timestamp AS status_timestamp,
    s.inserted_at AS status_inserted_at, s.updated_at AS status_updated_at, s.id AS status_id,
    s.message_id AS status_message_id, s.number_id AS status_number_id
FROM $clean_messages m
LEFT JOIN $status_counts_pivot c ON c.message_uuid = m.uuid
LEFT JOIN $latest_status_overall s ON s.message_uuid = m.uuid
