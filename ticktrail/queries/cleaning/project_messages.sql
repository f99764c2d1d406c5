SELECT id AS message_id, uuid AS message_uuid, message_type, masked_addressees, masked_author,
    content, author_type, direction, external_id, external_timestamp, masked_from_addr, is_deleted,
    rendered_content, source_type, inserted_at AS message_inserted_at,
    updated_at AS message_updated_at, last_status AS msg_last_status_raw,
    last_status_timestamp AS msg_last_status_timestamp_raw
FROM messages_raw
