WITH events AS (
    SELECT DISTINCT message_uuid, status, timestamp FROM $dated_statuses WHERE $is_known(status)
), steps AS (
    SELECT lag(status) OVER history AS from_status, status AS to_status,
        (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER history)) / 1e6 AS gap
    FROM events
    WINDOW history AS (
        PARTITION BY message_uuid
        ORDER BY timestamp,
            list_position(['sent', 'delivered', 'read', 'failed', 'deleted'], status))
)
SELECT from_status, to_status, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, avg(gap) AS mean_seconds
FROM steps
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
