SELECT number_id, status, count(*) AS events FROM statuses_raw GROUP BY number_id, status
