WITH c AS (SELECT customer_id, bool_or(plan_id IN (1, 2, 3)) AS paid FROM subscriptions GROUP BY ALL),
t AS (SELECT count(*) AS customers, count(*) FILTER (WHERE NOT paid) AS never_paid FROM c)
SELECT customers, never_paid, (((200 * (never_paid) + (customers)) // (2 * (customers))) / 1.0) AS never_paid_pct FROM t
