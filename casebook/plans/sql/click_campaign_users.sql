WITH ev AS (SELECT DISTINCT * FROM site_events),
agg AS (
  SELECT e.visit_id, min(e.cookie_id) AS cookie_id, min(e.event_time) AS visit_start_time,
         count(*) FILTER (WHERE e.event_type = 1) AS page_views, count(*) FILTER (WHERE e.event_type = 2) AS cart_adds,
         CAST(coalesce(max(CASE WHEN e.event_type = 3 THEN 1 ELSE 0 END), 0) AS INTEGER) AS purchase,
         count(*) FILTER (WHERE e.event_type = 4) AS impressions, count(*) FILTER (WHERE e.event_type = 5) AS clicks,
         string_agg(h.page_name, ', ' ORDER BY e.sequence_number, e.event_time, e.page_id) FILTER (WHERE e.event_type = 2 AND h.page_id IS NOT NULL) AS cart_products
  FROM ev e LEFT JOIN page_hierarchy h ON e.page_id = h.page_id GROUP BY e.visit_id),
camp AS (
  SELECT a.visit_id, arg_min(c.campaign_name, (-epoch(c.start_date), c.campaign_id)) AS campaign_name
  FROM agg a JOIN campaigns c ON c.start_date <= a.visit_start_time AND a.visit_start_time <= c.end_date GROUP BY a.visit_id),
vs AS (
  SELECT visit_id, cookie_id, visit_start_time, page_views, cart_adds, purchase, campaign_name, impressions, clicks, cart_products
  FROM agg LEFT JOIN camp USING (visit_id)),
owned AS (
  SELECT campaign_name, user_id, vs.* EXCLUDE (campaign_name)
  FROM vs JOIN (SELECT DISTINCT user_id, cookie_id FROM users) USING (cookie_id) WHERE campaign_name IS NOT NULL),
marked AS (
  SELECT *, bool_or(impressions > 0) OVER (PARTITION BY campaign_name, user_id) AS exposed FROM owned)
SELECT campaign_name, exposed, count(DISTINCT user_id) AS users, count(*) AS visits,
       sum(page_views) / count(DISTINCT user_id) AS views_per_user,
       sum(cart_adds) / count(DISTINCT user_id) AS cart_adds_per_user,
       sum(purchase) / count(DISTINCT user_id) AS purchases_per_user,
       100.0 * count(DISTINCT CASE WHEN purchase > 0 THEN user_id END) / count(DISTINCT user_id) AS buyer_pct
FROM marked
GROUP BY campaign_name, exposed
