SELECT check_name, 'count' AS check_type, value, description,
    CASE WHEN is_defect AND value > 0 THEN 'error' ELSE 'info' END AS severity
FROM (VALUES
    ('total_messages', (SELECT count(*) FROM $clean_messages), 'Total messages processed', false),
    ('total_statuses', (SELECT count(*) FROM $clean_statuses), 'Total status records processed',
        false),
    ('missing_required_fields', $count_missing_required, 'Records missing required fields', true),
    ('invalid_statuses', $count_invalid_statuses, 'Status records with invalid values', true)
) checks(check_name, value, description, is_defect)
