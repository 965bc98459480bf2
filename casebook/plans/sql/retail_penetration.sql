WITH a AS (SELECT count(DISTINCT txn_id) AS tot FROM basket_lines),
q AS (
  SELECT p.product_id, p.product_name, count(DISTINCT l.txn_id) AS transactions
  FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id GROUP BY ALL)
SELECT q.product_id, q.product_name, q.transactions, (((20000 * (q.transactions) + (a.tot)) // (2 * (a.tot))) / 100.0) AS penetration_pct FROM q, a
