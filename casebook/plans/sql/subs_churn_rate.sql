WITH t AS (SELECT count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) FILTER (WHERE plan_id = 4) AS churned FROM subscriptions)
SELECT customers, churned, (((2000 * (churned) + (customers)) // (2 * (customers))) / 10.0) AS churn_pct FROM t
