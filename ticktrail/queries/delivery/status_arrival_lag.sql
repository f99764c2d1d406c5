WITH events AS (
    SELECT status, $readable_time(s.timestamp) AS happened, $readable_time(inserted_at) AS logged,
        (epoch_us(logged) - epoch_us(happened)) / 1e6 AS delay
    FROM statuses_raw s
    WHERE $is_known(status)
)
SELECT happened::DATE AS day, status, count(*) AS events,
    count(*) FILTER (delay < 0) AS negative_lags,
    count(*) FILTER (delay > 3600) AS over_one_hour,
    count(*) FILTER (logged::DATE > happened::DATE) AS arrived_later_day,
    avg(delay) FILTER (delay >= 0) AS mean_lag_seconds,
    max(delay) FILTER (delay >= 0) AS max_lag_seconds
FROM events
WHERE delay IS NOT NULL
GROUP BY day, status
