WITH daily AS (
    SELECT number_id, $readable_time(s.timestamp)::DATE AS day, count(*) AS outcomes,
        count(*) FILTER (status = 'failed') AS failed
    FROM statuses_raw s
    WHERE number_id IS NOT NULL AND status IN ('delivered', 'failed')
    GROUP BY number_id, day
    HAVING day IS NOT NULL
)
SELECT d.number_id, d.day, d.outcomes, d.failed, d.failed / d.outcomes AS failure_rate,
    sum(past.failed) / sum(past.outcomes) AS baseline_rate,
    (d.failed >= 3 AND d.failed * sum(past.outcomes) > 3 * sum(past.failed) * d.outcomes) IS TRUE
        AS spike
FROM daily d
LEFT JOIN daily past ON past.number_id = d.number_id AND d.day - past.day BETWEEN 1 AND 7
GROUP BY d.number_id, d.day, d.outcomes, d.failed
