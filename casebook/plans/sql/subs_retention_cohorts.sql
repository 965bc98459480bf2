-- Every customer's plan is looked up again at every month's end.
WITH changes AS (
    SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions WHERE plan_id BETWEEN 0 AND 4
), months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(start_date)), date_trunc('month', max(start_date)),
                                       INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM changes
), ends AS (
    SELECT month_start, customer_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort_month,
           last(plan_id ORDER BY start_date, plan_id) AS plan_id
    FROM months JOIN changes ON start_date < month_start + INTERVAL 1 MONTH
    GROUP BY month_start, customer_id
)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, month_start) AS INTEGER) AS month_no,
       count(*) AS cohort_customers,
       count(*) FILTER (plan_id IN (1, 2, 3)) AS paying_customers,
       100.0 * count(*) FILTER (plan_id IN (1, 2, 3)) / count(*) AS paying_pct
FROM ends
GROUP BY cohort_month, month_start
