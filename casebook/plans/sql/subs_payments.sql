WITH s AS (SELECT DISTINCT * FROM subscriptions),
p AS (SELECT *, lead(plan_id) OVER w AS np, lead(start_date) OVER w AS nd FROM s WHERE plan_id <> 0
      WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)),
e AS (SELECT *, CASE WHEN plan_id IN (1, 2) AND np IS NULL THEN DATE '2020-12-31'
                     WHEN plan_id IN (1, 2) AND np IN (3, 4) THEN nd ELSE start_date END AS end_d
      FROM p WHERE plan_id IN (1, 2, 3)),
x AS (SELECT customer_id, plan_id, end_d, CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE) AS payment_date
      FROM (SELECT *, unnest(generate_series(0, date_diff('month', start_date, end_d) + 1)) AS k FROM e WHERE start_date <= end_d))
SELECT customer_id, plan_id, CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END AS plan_name, CAST(CASE plan_id WHEN 0 THEN 0.00 WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 WHEN 3 THEN 199.00 END AS DECIMAL(5,2)) AS amount, payment_date,
       CAST(dense_rank() OVER (PARTITION BY customer_id ORDER BY payment_date) AS INTEGER) AS payment_order
FROM x WHERE payment_date <= end_d
