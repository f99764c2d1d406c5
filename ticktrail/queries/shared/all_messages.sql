SELECT *, NULL::DATE AS load_date FROM messages_raw UNION ALL BY NAME SELECT * FROM messages_daily
