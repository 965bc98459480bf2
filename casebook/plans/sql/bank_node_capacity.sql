WITH flows AS (
  SELECT customer_id, txn_date, sum(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END) AS flow
  FROM customer_transactions
  WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL
  GROUP BY customer_id, txn_date),
days AS (
  SELECT CAST(unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY)) AS DATE) AS day FROM flows),
held AS (
  SELECT c.customer_id, d.day, greatest(sum(coalesce(f.flow, 0)) OVER (PARTITION BY c.customer_id ORDER BY d.day), 0) AS data
  FROM (SELECT DISTINCT customer_id FROM flows) c CROSS JOIN days d
  LEFT JOIN flows f ON f.customer_id = c.customer_id AND f.txn_date = d.day),
placed AS (
  SELECT DISTINCT n.region_id, n.node_id, n.customer_id, d.day
  FROM customer_nodes n JOIN days d ON n.start_date <= d.day AND d.day <= n.end_date),
loads AS (
  SELECT n.region_id, n.node_id, d.day, coalesce(l.load, 0) AS load
  FROM (SELECT DISTINCT region_id, node_id FROM customer_nodes) n CROSS JOIN days d
  LEFT JOIN (SELECT region_id, node_id, day, sum(data) AS load FROM placed JOIN held USING (customer_id, day) GROUP BY ALL) l
    ON l.region_id = n.region_id AND l.node_id = n.node_id AND l.day = d.day)
SELECT region_id, node_id, CAST(date_trunc('month', day) AS DATE) AS month_start, CAST(max(load) AS BIGINT) AS peak_load,
       arg_min(day, (-load, day)) AS peak_day, CAST(arg_max(load, day) AS BIGINT) AS closing_load
FROM loads GROUP BY ALL
