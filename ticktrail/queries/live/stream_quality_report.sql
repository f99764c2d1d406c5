SELECT total_messages, total_statuses, missing_required_fields, invalid_statuses, duplicates_found,
    100 - 20 * least(missing_required_fields, 1) - 20 * least(invalid_statuses, 1)
        AS data_quality_score
FROM $quality_report
