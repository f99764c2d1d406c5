WITH report AS $quality_report
SELECT count(*) AS unified_rows,
    coalesce(sum(COLUMNS(['sent', 'delivered', 'read', 'failed', 'deleted'])), 0)::BIGINT,
    (SELECT count(*) FROM $detect_duplicates) AS duplicate_records,
    (SELECT total_statuses FROM report) AS total_statuses,
    (SELECT invalid_statuses FROM report) AS invalid_statuses,
    (SELECT missing_required_fields FROM report) AS missing_required_fields,
    (SELECT duplicates_found FROM report) AS duplicates_found
FROM $unified_cleaned
