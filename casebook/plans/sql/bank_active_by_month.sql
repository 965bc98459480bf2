WITH ledger AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount,
         CAST(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END AS BIGINT) AS signed_amount
  FROM customer_transactions
  WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL),
c AS (SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month_start, customer_id,
             count(*) FILTER (WHERE txn_type = 'deposit') AS dep,
             count(*) FILTER (WHERE txn_type <> 'deposit') AS outs
      FROM ledger GROUP BY ALL)
SELECT month_start, count(*) FILTER (WHERE dep >= 2 AND outs >= 1) AS active_customers FROM c GROUP BY month_start
