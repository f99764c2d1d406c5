SELECT date_trunc('week', inserted_at)::DATE AS week_start, count(DISTINCT user_addr) AS users,
    count(DISTINCT user_addr) FILTER (direction = 'inbound') AS active_users,
    active_users / users AS engagement_rate
FROM $dated_messages
WHERE user_addr IS NOT NULL
GROUP BY week_start
