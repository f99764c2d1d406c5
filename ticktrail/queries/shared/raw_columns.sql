SELECT 'messages_raw' AS table_name, column_name FROM (DESCRIBE SELECT * FROM messages_raw)
UNION ALL
SELECT 'statuses_raw', column_name FROM (DESCRIBE SELECT * FROM statuses_raw)
