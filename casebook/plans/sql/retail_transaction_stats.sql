WITH t AS (
  SELECT txn_id, count(DISTINCT prod_id) AS u, sum(qty * price) AS r, sum(qty * price * discount) AS d
  FROM basket_lines GROUP BY txn_id)
SELECT count(*) AS transactions,
       (((200 * (sum(u)) + (count(*))) // (2 * (count(*)))) / 100.0) AS avg_unique_products,
       (((200 * (sum(r)) + (count(*))) // (2 * (count(*)))) / 100.0) AS avg_revenue,
       (((2 * sum(d) + count(*)) // (2 * count(*))) / 100.0) AS avg_discount
FROM t
