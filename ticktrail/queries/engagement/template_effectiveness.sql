WITH sends AS (
    SELECT *, EXISTS (
        FROM $dated_messages reply
        WHERE reply.direction = 'inbound' AND reply.user_addr = m.user_addr
            AND reply.inserted_at > m.inserted_at
            AND reply.inserted_at <= m.inserted_at + INTERVAL 24 HOUR) AS answered
    FROM $flagged_messages m
    WHERE direction = 'outbound' AND message_type IN ('template', 'hsm')
        AND inserted_at IS NOT NULL AND content IS NOT NULL AND user_addr IS NOT NULL
)
SELECT content, count(*) AS sends, count(DISTINCT user_addr) AS recipients,
    count(*) FILTER (was_read) AS read, count(*) FILTER (answered) AS replied,
    read / count(*) AS read_rate, replied / count(*) AS reply_rate
FROM sends
GROUP BY content
