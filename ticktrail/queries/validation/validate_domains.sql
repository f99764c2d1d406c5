SELECT id, uuid, column_name, bad_value
FROM messages_raw UNPIVOT (bad_value FOR column_name IN (direction, message_type, author_type))
WHERE bad_value <> '' AND NOT CASE column_name
    WHEN 'direction' THEN bad_value IN ('inbound', 'outbound')
    WHEN 'message_type' THEN $is_message_type(bad_value)
    ELSE $is_author_type(bad_value)
END
