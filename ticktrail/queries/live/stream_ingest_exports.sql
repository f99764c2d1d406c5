WITH records AS (
    SELECT export_id, tab, count(cell) FILTER (CASE tab
        WHEN 'messages' THEN column_name IN ('uuid', 'inserted_at')
            OR column_name = 'id' AND $text_integer(cell) IS NOT NULL
        ELSE column_name IN ('message_uuid', 'status', 'timestamp')
    END) = 3 AS complete
    FROM $export_cells
    GROUP BY export_id, tab, record
)
SELECT export_id, tab, count(*) FILTER (complete) AS landed,
    count(*) FILTER (NOT complete) AS quarantined
FROM records
GROUP BY export_id, tab
