SELECT 'messages_raw' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM messages_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'statuses_raw', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM statuses_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
