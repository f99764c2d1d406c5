WITH waits AS (
    SELECT sent_at, (epoch_us(read_at) - epoch_us(sent_at)) / 1e6 AS wait
    FROM $first_times
    WHERE sent_at IS NOT NULL
)
SELECT isodow(sent_at)::INTEGER AS weekday, hour(sent_at)::INTEGER AS hour, count(*) AS messages,
    count(*) FILTER (wait BETWEEN 0 AND 86400) AS read_in_day,
    read_in_day / messages AS read_rate,
    median(wait) FILTER (wait BETWEEN 0 AND 86400) AS median_wait_seconds
FROM waits
GROUP BY 1, 2
