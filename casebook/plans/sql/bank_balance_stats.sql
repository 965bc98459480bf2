WITH ledger AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount,
         CAST(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END AS BIGINT) AS signed_amount
  FROM customer_transactions
  WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL),
r AS (SELECT customer_id, sum(signed_amount) OVER (PARTITION BY customer_id ORDER BY txn_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rb FROM ledger)
SELECT customer_id, CAST(min(rb) AS BIGINT) AS min_balance, CAST(max(rb) AS BIGINT) AS max_balance,
       (sign(sum(rb)) * (((20 * abs(sum(rb)) + (count(*))) // (2 * (count(*)))) / 10.0)) AS avg_balance
FROM r GROUP BY customer_id
