WITH ledger AS (
  SELECT customer_id, txn_date FROM customer_transactions
  WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL),
c AS (SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month_start, customer_id, count(*) AS n FROM ledger GROUP BY ALL)
SELECT month_start, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS transactions, count(*) FILTER (WHERE n > 1) AS customers
FROM c GROUP BY month_start
