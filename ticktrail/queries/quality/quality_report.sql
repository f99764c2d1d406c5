SELECT total_messages, total_statuses, 0::BIGINT AS messages_without_status,
    $count_invalid_statuses AS invalid_statuses, 0::BIGINT AS future_timestamps,
    $count_missing_required AS missing_required_fields,
    (SELECT count(*) FROM $detect_duplicates) AS duplicates_found,
    TIMESTAMP '2025-01-01' AS report_generated_at
FROM $row_totals
