WITH q AS (
  SELECT p.segment_id, p.segment_name, p.product_id, p.product_name, CAST(sum(l.qty * l.price) AS BIGINT) AS revenue
  FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id GROUP BY ALL),
s AS (SELECT segment_id, sum(revenue) AS tot FROM q GROUP BY segment_id)
SELECT q.segment_id, q.segment_name, q.product_id, q.product_name, q.revenue, (((20000 * (q.revenue) + (s.tot)) // (2 * (s.tot))) / 100.0) AS pct
FROM q JOIN s USING (segment_id)
