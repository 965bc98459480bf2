WITH changes AS (SELECT DISTINCT * FROM subscriptions WHERE plan_id IN (0, 1, 2, 3, 4)),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS n,
         lag(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS previous
  FROM changes),
stays AS (
  SELECT s.plan_id, s.start_date,
         (SELECT min(o.start_date) FROM ordered o WHERE o.customer_id = s.customer_id AND o.n > s.n AND o.plan_id <> s.plan_id) AS finish
  FROM ordered s WHERE s.plan_id IN (1, 2, 3) AND s.previous IS DISTINCT FROM s.plan_id),
lasting AS (
  SELECT plan_id, finish, coalesce(finish, (SELECT max(start_date) FROM changes)) - start_date AS days FROM stays),
ends AS (SELECT plan_id, days, count(*) AS ended FROM lasting WHERE finish IS NOT NULL GROUP BY plan_id, days),
risk AS (
  SELECT e.*, (SELECT count(*) FROM lasting l WHERE l.plan_id = e.plan_id AND l.days >= e.days) AS at_risk FROM ends e)
SELECT plan_id, CAST(days AS INTEGER) AS days, at_risk, ended,
       100 * product(1 - ended / at_risk) OVER (PARTITION BY plan_id ORDER BY days) AS survival_pct
FROM risk
