SELECT * REPLACE (
    CASE WHEN NOT isnan(message_id) THEN message_id END AS message_id,
    CASE WHEN NOT isnan(number_id) THEN number_id END AS number_id)
FROM statuses_staged
