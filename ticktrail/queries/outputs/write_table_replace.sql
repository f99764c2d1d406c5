SELECT * FROM statuses_raw
