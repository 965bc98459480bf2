WITH d AS (SELECT customer_id, min(start_date) FILTER (WHERE plan_id = 3) - min(start_date) FILTER (WHERE plan_id = 0) AS days FROM subscriptions GROUP BY ALL HAVING days IS NOT NULL)
SELECT count(*) AS customers, (sign(sum(days)) * (((2 * abs(sum(days)) + (count(*))) // (2 * (count(*)))) / 1.0)) AS avg_days FROM d
