WITH streaks AS (
    SELECT user_addr, count(*) AS days
    FROM (
        SELECT user_addr,
            day - (row_number() OVER (PARTITION BY user_addr ORDER BY day))::INTEGER AS streak
        FROM $active_days
    )
    GROUP BY user_addr, streak
)
SELECT user_addr, min(inserted_at) AS first_seen, max(inserted_at) AS last_seen,
    count(*) FILTER (direction = 'inbound') AS inbound,
    count(*) FILTER (direction = 'outbound') AS outbound,
    count(*) FILTER (direction = 'outbound' AND was_read) AS outbound_read,
    count(DISTINCT inserted_at::DATE) FILTER (direction = 'inbound') AS active_days,
    (SELECT coalesce(max(s.days), 0) FROM streaks s WHERE s.user_addr = m.user_addr)
        AS longest_streak
FROM $flagged_messages m
WHERE user_addr IS NOT NULL AND inserted_at IS NOT NULL
GROUP BY user_addr
