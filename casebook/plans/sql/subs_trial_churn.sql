WITH s AS (SELECT DISTINCT * FROM subscriptions), n AS (SELECT *, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan, lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev_plan FROM s),
t AS (SELECT count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) FILTER (WHERE plan_id = 0 AND next_plan = 4) AS trial_churned FROM n)
SELECT customers, trial_churned, (((200 * (trial_churned) + (customers)) // (2 * (customers))) / 1.0) AS trial_churn_pct FROM t
