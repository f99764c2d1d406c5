SELECT *, NULL::DATE AS load_date FROM statuses_raw UNION ALL BY NAME SELECT * FROM statuses_daily
