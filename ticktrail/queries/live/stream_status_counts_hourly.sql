SELECT date_trunc('hour', happened) AS hour_start,
    count(*) FILTER (status = 'sent') AS sent,
    count(*) FILTER (status = 'delivered') AS delivered,
    count(*) FILTER (status = 'read') AS read,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'deleted') AS deleted,
    count(*) FILTER (NOT $is_known(status)) AS unknown
FROM (SELECT status, $readable_time(s.timestamp) AS happened FROM statuses_raw s)
WHERE status IS NOT NULL AND happened <= TIMESTAMP '2025-01-01'
GROUP BY hour_start
