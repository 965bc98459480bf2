WITH ledger AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount,
         CAST(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END AS BIGINT) AS signed_amount
  FROM customer_transactions
  WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL)
SELECT * FROM ledger
