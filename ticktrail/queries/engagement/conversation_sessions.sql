WITH paused AS (
    SELECT user_addr, inserted_at, direction,
        (lag(inserted_at) OVER (PARTITION BY user_addr ORDER BY inserted_at)
            >= inserted_at - INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM $dated_messages
    WHERE user_addr IS NOT NULL
), placed AS (
    SELECT *, max(inserted_at) FILTER (opens) OVER (PARTITION BY user_addr ORDER BY inserted_at)
        AS session_start
    FROM paused
)
SELECT user_addr, session_start, max(inserted_at) AS session_end,
    count(*) FILTER (direction = 'inbound') AS inbound,
    count(*) FILTER (direction = 'outbound') AS outbound,
    bool_or(direction = 'inbound' AND inserted_at = session_start) AS user_initiated
FROM placed
GROUP BY user_addr, session_start
