SELECT 'unified_messages' AS output_name, count(*) AS record_count FROM $clean_messages
UNION ALL SELECT 'duplicates', count(*) FROM $detect_duplicates
UNION ALL SELECT 'quality_report', 1
