SELECT (SELECT count(*) FROM $clean_messages) AS total_messages,
    (SELECT count(*) FROM $clean_statuses) AS total_statuses
