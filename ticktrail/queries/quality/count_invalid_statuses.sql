SELECT count(*) AS invalid_statuses FROM $clean_statuses WHERE NOT $is_known(status)
