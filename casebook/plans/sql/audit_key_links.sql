WITH refs AS (
  SELECT 'site_events.page_id' AS link, CAST(page_id AS VARCHAR) AS k FROM site_events
  UNION ALL SELECT 'site_events.cookie_id', cookie_id FROM site_events
  UNION ALL SELECT 'basket_lines.prod_id', prod_id FROM basket_lines
  UNION ALL SELECT 'interest_metrics.interest_id', coalesce(CAST(TRY_CAST(trim(interest_id) AS BIGINT) AS VARCHAR), interest_id) FROM interest_metrics
  UNION ALL SELECT 'runner_orders.order_id', CAST(order_id AS VARCHAR) FROM runner_orders
  UNION ALL SELECT 'runner_orders.runner_id', CAST(runner_id AS VARCHAR) FROM runner_orders
  UNION ALL SELECT 'pizza_orders.pizza_id', CAST(pizza_id AS VARCHAR) FROM pizza_orders
  UNION ALL SELECT 'customer_transactions.customer_id', CAST(customer_id AS VARCHAR) FROM customer_transactions),
known AS (
  SELECT 'site_events.page_id' AS link, CAST(page_id AS VARCHAR) AS k FROM page_hierarchy
  UNION SELECT 'site_events.cookie_id', cookie_id FROM users
  UNION SELECT 'basket_lines.prod_id', product_id FROM product_details
  UNION SELECT 'interest_metrics.interest_id', CAST(id AS VARCHAR) FROM interest_map
  UNION SELECT 'runner_orders.order_id', CAST(order_id AS VARCHAR) FROM pizza_orders
  UNION SELECT 'runner_orders.runner_id', CAST(runner_id AS VARCHAR) FROM runners
  UNION SELECT 'pizza_orders.pizza_id', CAST(item_id AS VARCHAR) FROM pizza_menu WHERE item_type = 'pizza'
  UNION SELECT 'customer_transactions.customer_id', CAST(customer_id AS VARCHAR) FROM customer_nodes),
orphans AS (SELECT * FROM refs ANTI JOIN known USING (link, k) WHERE k IS NOT NULL),
unused AS (SELECT * FROM known ANTI JOIN refs USING (link, k) WHERE k IS NOT NULL)
SELECT link, count(*) AS total_rows, count(*) - count(k) AS null_rows,
       (SELECT count(*) FROM orphans o WHERE o.link = refs.link) AS orphan_rows,
       (SELECT count(DISTINCT k) FROM orphans o WHERE o.link = refs.link) AS orphan_keys,
       (SELECT count(*) FROM unused u WHERE u.link = refs.link) AS unused_keys
FROM refs GROUP BY link
