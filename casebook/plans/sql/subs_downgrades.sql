WITH s AS (SELECT DISTINCT * FROM subscriptions), n AS (SELECT *, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan, lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev_plan FROM s)
SELECT count(DISTINCT customer_id) AS customers FROM n WHERE plan_id = 1 AND prev_plan = 2 AND year(start_date) = 2020
