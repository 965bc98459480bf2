WITH s AS (SELECT DISTINCT * FROM subscriptions), n AS (SELECT *, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan, lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS prev_plan FROM s),
a AS (SELECT count(DISTINCT customer_id) AS tot FROM s)
SELECT next_plan AS plan_id, count(DISTINCT customer_id) AS customers, (((20000 * (count(DISTINCT customer_id)) + (any_value(tot))) // (2 * (any_value(tot)))) / 100.0) AS pct
FROM n, a WHERE plan_id = 0 AND next_plan IS NOT NULL GROUP BY next_plan
