WITH q AS (
  SELECT p.category_name, CAST(sum(l.qty * l.price) AS BIGINT) AS revenue
  FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id GROUP BY ALL),
t AS (SELECT sum(qty * price) AS tot FROM basket_lines)
SELECT q.category_name, q.revenue, (((20000 * (q.revenue) + (t.tot)) // (2 * (t.tot))) / 100.0) AS pct FROM q, t
