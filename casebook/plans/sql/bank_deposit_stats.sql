WITH ledger AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount,
         CAST(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END AS BIGINT) AS signed_amount
  FROM customer_transactions
  WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL),
d AS (SELECT customer_id, count(*) AS n, sum(txn_amount) AS s FROM ledger WHERE txn_type = 'deposit' GROUP BY ALL)
SELECT count(*) AS customers, (sign(sum(n)) * (((20 * abs(sum(n)) + (count(*))) // (2 * (count(*)))) / 10.0)) AS avg_deposit_count, (sign(sum(s)) * (((20 * abs(sum(s)) + (count(*))) // (2 * (count(*)))) / 10.0)) AS avg_deposit_total FROM d
