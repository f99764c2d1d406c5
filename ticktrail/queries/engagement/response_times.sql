WITH traffic AS (SELECT * FROM $dated_messages WHERE user_addr IS NOT NULL), responses AS (
    SELECT * FROM traffic
    WHERE direction = 'outbound'
    QUALIFY row_number() OVER (
        PARTITION BY user_addr, inserted_at ORDER BY id, author_type NULLS FIRST) = 1
)
SELECT q.id, q.user_addr, q.inserted_at AS received_at, r.id AS response_id,
    r.author_type AS response_author_type, r.inserted_at AS responded_at,
    (epoch_us(r.inserted_at) - epoch_us(q.inserted_at)) / 1e6 AS wait_seconds
FROM (SELECT * FROM traffic WHERE direction = 'inbound') q
ASOF LEFT JOIN responses r ON q.user_addr = r.user_addr AND q.inserted_at < r.inserted_at
