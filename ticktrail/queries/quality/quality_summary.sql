SELECT max(value) FILTER (check_name = 'total_messages') AS total_messages,
    max(value) FILTER (check_name = 'total_statuses') AS total_statuses,
    100 - 20 * count(*) FILTER (severity = 'error') AS data_quality_score,
    count(*) FILTER (severity = 'error') AS errors_found,
    count(*) FILTER (severity = 'warning') AS warnings_found,
    '2025-01-01T00:00:00' AS report_generated_at
FROM $quality_checks
