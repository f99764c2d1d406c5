WITH checked AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN $text_integer(id) IS NULL THEN 'id' END,
        CASE WHEN message_type IS NULL THEN 'message_type' END,
        CASE WHEN author_type IS NULL THEN 'author_type' END,
        CASE WHEN direction IS NULL THEN 'direction' END,
        CASE WHEN uuid IS NULL THEN 'uuid' END,
        CASE WHEN inserted_at IS NULL THEN 'inserted_at' END,
        CASE WHEN updated_at IS NULL THEN 'updated_at' END), '') AS errors
    FROM messages_staged
)
SELECT * EXCLUDE (errors), errors IS NULL AS valid, errors FROM checked
