SELECT * FROM $clean_statuses WHERE timestamp IS NOT NULL
