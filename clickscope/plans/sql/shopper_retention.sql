WITH active AS (
    SELECT DISTINCT user_id, (ts AT TIME ZONE 'UTC')::DATE AS day FROM user_behavior
), cohorts AS (
    SELECT user_id, min(day) AS cohort_day FROM active GROUP BY user_id
), sizes AS (
    SELECT cohort_day, count(*) AS cohort_users FROM cohorts GROUP BY cohort_day
)
SELECT cohort_day, (day - cohort_day)::INTEGER AS days_later, cohort_users, count(*) AS active_users
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY ALL
