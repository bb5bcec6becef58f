WITH bought AS (
    SELECT DISTINCT CAST(trunc(user_id) AS BIGINT) AS user_id, CAST(date_trunc('month', sale_date) AS DATE) AS bought_month
    FROM revenue_rows
    WHERE transaction_id IS NOT NULL AND NOT isnan(transaction_id)
        AND user_id IS NOT NULL AND NOT isnan(user_id) AND sale_date IS NOT NULL
),
cohorts AS (
    SELECT user_id, bought_month, min(bought_month) OVER (PARTITION BY user_id) AS cohort_month FROM bought
),
sizes AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, bought_month) AS INTEGER) AS months_later,
    count(*) AS users, any_value(cohort_users) AS cohort_users
FROM cohorts JOIN sizes USING (cohort_month)
GROUP BY 1, 2
