SELECT * REPLACE (
        (SELECT count(*) FROM $messages_without_status) AS messages_without_status,
        (SELECT count(*) FROM $future_timestamps) AS future_timestamps),
    unnest((SELECT list(c) FROM $quality_checks c), recursive := true)
FROM $quality_report
