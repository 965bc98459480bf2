WITH q AS (
  SELECT p.category_id, p.category_name, p.product_id, p.product_name, CAST(sum(l.qty) AS BIGINT) AS total_qty
  FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id
  GROUP BY ALL)
SELECT category_id, category_name, product_id, product_name, total_qty FROM q
WHERE total_qty = (SELECT max(total_qty) FROM q q2 WHERE q2.category_id = q.category_id)
