WITH v AS (
  SELECT visit_id, bool_or(event_type = 1 AND page_id IN (SELECT page_id FROM page_hierarchy WHERE page_name = 'Checkout')) AS ck,
         bool_or(event_type = 3) AS p FROM site_events GROUP BY visit_id),
t AS (SELECT count(*) AS visits, count(*) FILTER (WHERE ck AND NOT p) AS checkout_no_purchase FROM v)
SELECT visits, checkout_no_purchase, (((20000 * (checkout_no_purchase) + (visits)) // (2 * (visits))) / 100.0) AS dropoff_pct FROM t
