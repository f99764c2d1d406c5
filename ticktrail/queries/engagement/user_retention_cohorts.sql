WITH placed AS (
    SELECT user_addr, date_trunc('week', day)::DATE AS active_week,
        min(active_week) OVER (PARTITION BY user_addr) AS cohort_week
    FROM $active_days
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_addr) AS cohort_users FROM placed GROUP BY cohort_week
)
SELECT cohort_week, ((active_week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_users,
    count(DISTINCT user_addr) AS active_users, active_users / cohort_users AS retention
FROM placed JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_users
