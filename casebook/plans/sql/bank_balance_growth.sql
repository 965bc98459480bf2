WITH ledger AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount,
         CAST(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END AS BIGINT) AS signed_amount
  FROM customer_transactions
  WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL),
m AS (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start, sum(signed_amount) AS f
      FROM ledger GROUP BY ALL),
firsts AS (SELECT customer_id, min(month_start) AS a FROM m GROUP BY ALL),
lastm AS (SELECT max(month_start) AS b FROM m),
cal AS (SELECT customer_id, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM firsts, lastm),
closing AS (
  SELECT c.customer_id, c.month_start, CAST(coalesce(m.f, 0) AS BIGINT) AS net_flow,
         CAST(sum(coalesce(m.f, 0)) OVER (PARTITION BY c.customer_id ORDER BY c.month_start) AS BIGINT) AS closing_balance
  FROM cal c LEFT JOIN m USING (customer_id, month_start)),
fl AS (SELECT customer_id, arg_min(closing_balance, month_start) AS f, arg_max(closing_balance, month_start) AS l FROM closing GROUP BY ALL)
SELECT count(*) AS customers, count(*) FILTER (WHERE 20 * l > 20 * f + abs(f)) AS growing_customers,
       (((2000 * (count(*) FILTER (WHERE 20 * l > 20 * f + abs(f))) + (count(*))) // (2 * (count(*)))) / 10.0) AS growing_pct
FROM fl
