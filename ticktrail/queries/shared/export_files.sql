-- Each download split into records of cells, with what its tab expects of the header.
WITH split AS (
    SELECT export_id, tab, [
        [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)]
        FOR line IN regexp_extract_all(
            regexp_replace(body, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+')] AS lines
    FROM sheet_exports
)
SELECT export_id, tab, coalesce(lines[1], []) AS header, lines[2:] AS records,
    CASE tab
        WHEN 'messages' THEN [
            'id', 'message_type', 'masked_addressees', 'masked_author', 'content', 'author_type',
            'direction', 'external_id', 'external_timestamp', 'masked_from_addr', 'is_deleted',
            'last_status', 'last_status_timestamp', 'rendered_content', 'source_type', 'uuid',
            'inserted_at', 'updated_at']
        WHEN 'statuses' THEN [
            'id', 'status', 'timestamp', 'uuid', 'message_uuid', 'message_id', 'number_id',
            'inserted_at', 'updated_at']
        ELSE []
    END AS expected,
    CASE tab
        WHEN 'messages' THEN list_has_all(header, [
            'id', 'message_type', 'author_type', 'direction', 'uuid', 'inserted_at', 'updated_at'])
        WHEN 'statuses' THEN list_has_all(header, [
            'id', 'status', 'timestamp', 'uuid', 'message_uuid', 'inserted_at', 'updated_at'])
        ELSE false
    END AS usable
FROM split
