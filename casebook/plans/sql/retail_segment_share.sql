WITH q AS (
  SELECT p.category_id, p.category_name, p.segment_id, p.segment_name, CAST(sum(l.qty * l.price) AS BIGINT) AS revenue
  FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id GROUP BY ALL),
c AS (SELECT category_id, sum(revenue) AS tot FROM q GROUP BY category_id)
SELECT q.category_id, q.category_name, q.segment_id, q.segment_name, q.revenue, (((20000 * (q.revenue) + (c.tot)) // (2 * (c.tot))) / 100.0) AS pct
FROM q JOIN c USING (category_id)
