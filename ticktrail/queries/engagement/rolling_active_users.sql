WITH active AS $active_days
SELECT today.day,
    count(DISTINCT user_addr) FILTER (active.day = today.day) AS active_1d,
    count(DISTINCT user_addr) FILTER (active.day > today.day - 7) AS active_7d,
    count(DISTINCT user_addr) AS active_28d,
    active_1d / active_28d AS stickiness
FROM (SELECT DISTINCT day FROM active) today
JOIN active ON active.day BETWEEN today.day - 27 AND today.day
GROUP BY today.day
