WITH phrases AS (
    SELECT date_trunc('week', inserted_at)::DATE AS week_start, lower($trimmed(content)) AS phrase,
        count(*) AS messages, count(DISTINCT masked_from_addr) AS users
    FROM $dated_messages
    WHERE direction = 'inbound' AND phrase IS NOT NULL
    GROUP BY week_start, phrase
)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY messages DESC, phrase))::INTEGER
        AS position,
    phrase, messages, users
FROM phrases
QUALIFY position <= 10
