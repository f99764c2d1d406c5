WITH spans AS (
    SELECT sent_at, least(delivered_at, read_at, failed_at, deleted_at) AS outcome_at
    FROM $first_times
    WHERE sent_at IS NOT NULL
), daily AS (
    SELECT day, count(*) FILTER (opens) AS opened, count(*) FILTER (NOT opens) AS closed
    FROM (
        SELECT sent_at::DATE AS day, true AS opens FROM spans
        UNION ALL
        SELECT greatest(sent_at, outcome_at)::DATE, false FROM spans WHERE outcome_at IS NOT NULL
    )
    GROUP BY day
)
SELECT *, (sum(opened - closed) OVER (ORDER BY day))::BIGINT AS backlog FROM daily
