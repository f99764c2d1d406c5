WITH checked AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN $text_integer(id) IS NULL THEN 'id' END,
        CASE WHEN status IS NULL THEN 'status' END,
        CASE WHEN timestamp IS NULL THEN 'timestamp' END,
        CASE WHEN uuid IS NULL THEN 'uuid' END,
        CASE WHEN NOT isnan(message_id) AND $float_integer(message_id) IS NULL
            THEN 'message_id' END,
        CASE WHEN NOT isnan(number_id) AND $float_integer(number_id) IS NULL THEN 'number_id' END,
        CASE WHEN inserted_at IS NULL THEN 'inserted_at' END,
        CASE WHEN updated_at IS NULL THEN 'updated_at' END), '') AS errors
    FROM statuses_staged
)
SELECT id, status, timestamp, uuid, message_uuid, errors IS NULL AS valid, errors FROM checked
