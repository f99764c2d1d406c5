SELECT * EXCLUDE (load_date) FROM $all_messages
