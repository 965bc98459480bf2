WITH s AS (SELECT DISTINCT * FROM subscriptions),
cur AS (SELECT customer_id, arg_max(plan_id, (start_date, plan_id)) AS plan_id FROM s WHERE start_date <= DATE '2020-12-31' GROUP BY ALL),
a AS (SELECT count(*) AS tot FROM cur)
SELECT plan_id, count(*) AS customers, (((2000 * (count(*)) + (any_value(tot))) // (2 * (any_value(tot)))) / 10.0) AS pct FROM cur, a GROUP BY plan_id
