SELECT CASE grouping(author_type, message_type)
        WHEN 0 THEN 'detail' WHEN 1 THEN 'author' ELSE 'total' END AS level,
    author_type, message_type, count(*) AS messages,
    count(*) FILTER (was_sent OR arrived) AS reached_sent,
    count(*) FILTER (arrived) AS reached_delivered,
    count(*) FILTER (was_read) AS reached_read,
    count(*) FILTER (was_failed AND NOT arrived) AS failed_undelivered,
    reached_read / nullif(reached_delivered, 0) AS read_rate
FROM $flagged_messages
WHERE direction = 'outbound'
GROUP BY ROLLUP (author_type, message_type)
