WITH sends AS (
    SELECT *, max(inserted_at) FILTER (arrived) OVER (PARTITION BY user_addr) AS last_success_at
    FROM $flagged_messages
    WHERE direction = 'outbound' AND inserted_at IS NOT NULL AND uuid IS NOT NULL
        AND user_addr IS NOT NULL
)
SELECT user_addr, count(DISTINCT uuid) AS failed_messages, min(inserted_at) AS failing_since,
    last_success_at
FROM sends
WHERE was_failed AND NOT arrived AND (last_success_at IS NULL OR inserted_at > last_success_at)
GROUP BY user_addr, last_success_at
HAVING failed_messages >= 3
