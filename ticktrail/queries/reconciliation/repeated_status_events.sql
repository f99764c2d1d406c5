SELECT message_uuid, status, timestamp AS event_time, count(*) AS copies,
    count(DISTINCT id) AS distinct_ids, min(inserted_at) AS first_arrival,
    max(inserted_at) AS last_arrival
FROM $dated_statuses
GROUP BY message_uuid, status, timestamp
HAVING count(*) > 1
