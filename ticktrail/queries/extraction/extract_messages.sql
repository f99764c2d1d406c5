SELECT * EXCLUDE (export_id, record) REPLACE ($text_integer(id) AS id)
FROM (
    PIVOT (SELECT * FROM $export_cells WHERE tab = 'messages')
    ON column_name IN (
        'id', 'message_type', 'masked_addressees', 'masked_author', 'content', 'author_type',
        'direction', 'external_id', 'external_timestamp', 'masked_from_addr', 'is_deleted',
        'last_status', 'last_status_timestamp', 'rendered_content', 'source_type', 'uuid',
        'inserted_at', 'updated_at')
    USING max(cell)
    GROUP BY export_id, record
)
