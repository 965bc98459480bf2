WITH s AS (SELECT DISTINCT * FROM subscriptions)
SELECT customer_id, plan_id, start_date, CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name, CAST(CASE plan_id WHEN 0 THEN 0.00 WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 WHEN 3 THEN 199.00 END AS DECIMAL(5,2)) AS price,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS INTEGER) AS change_order
FROM s WHERE plan_id IN (0, 1, 2, 3, 4)
