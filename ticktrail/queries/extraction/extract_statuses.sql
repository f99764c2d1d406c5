SELECT * EXCLUDE (export_id, record) REPLACE (
    $text_integer(id) AS id,
    $text_integer(message_id) AS message_id,
    $text_integer(number_id) AS number_id)
FROM (
    PIVOT (SELECT * FROM $export_cells WHERE tab = 'statuses')
    ON column_name IN (
        'id', 'status', 'timestamp', 'uuid', 'message_uuid', 'message_id', 'number_id',
        'inserted_at', 'updated_at')
    USING max(cell)
    GROUP BY export_id, record
)
