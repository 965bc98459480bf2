WITH mine AS (
  SELECT u.user_id, e.*
  FROM (SELECT DISTINCT * FROM site_events) e JOIN (SELECT DISTINCT user_id, cookie_id FROM users) u USING (cookie_id)),
bought AS (SELECT user_id, max(event_time) AS last_purchase FROM mine WHERE event_type = 3 GROUP BY user_id)
SELECT m.user_id, m.page_id, p.page_name AS product_name, count(*) AS adds, max(m.event_time) AS last_added
FROM mine m JOIN page_hierarchy p ON p.page_id = m.page_id AND p.product_id IS NOT NULL
LEFT JOIN bought b ON b.user_id = m.user_id
WHERE m.event_type = 2 AND (last_purchase IS NULL OR m.event_time > last_purchase)
GROUP BY m.user_id, m.page_id, p.page_name
