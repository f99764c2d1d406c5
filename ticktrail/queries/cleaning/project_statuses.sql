SELECT * EXCLUDE (load_date) FROM statuses_daily
