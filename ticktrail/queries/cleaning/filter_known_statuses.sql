SELECT * FROM $clean_statuses WHERE $is_known(status)
