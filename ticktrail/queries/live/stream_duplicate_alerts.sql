WITH paused AS (
    SELECT masked_addressees, content, inserted_at,
        (lag(inserted_at) OVER (PARTITION BY masked_addressees, content ORDER BY inserted_at)
            >= inserted_at - INTERVAL 60 SECOND) IS NOT TRUE AS opens
    FROM $dated_messages
    WHERE direction = 'outbound' AND user_addr IS NOT NULL AND $trimmed(content) IS NOT NULL
), placed AS (
    SELECT *, max(inserted_at) FILTER (opens) OVER (
        PARTITION BY masked_addressees, content ORDER BY inserted_at) AS burst_start
    FROM paused
)
SELECT masked_addressees, content, burst_start, max(inserted_at) AS burst_end, count(*) AS messages
FROM placed
GROUP BY masked_addressees, content, burst_start
HAVING count(*) > 1
