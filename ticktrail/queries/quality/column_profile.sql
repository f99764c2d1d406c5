SELECT k.table_name, k.column_name, count(c.column_name) AS row_count,
    count(c.column_name) - count(cell) AS null_count,
    count(cell) - count($trimmed(cell)) AS blank_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell)) AS max_length
FROM $raw_columns k
LEFT JOIN $raw_cells c ON c.table_name = k.table_name AND c.column_name = k.column_name
GROUP BY k.table_name, k.column_name
