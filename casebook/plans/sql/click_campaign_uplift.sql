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
g AS (SELECT campaign_name, CASE WHEN clicks > 0 THEN 'click' WHEN impressions > 0 THEN 'impression' ELSE 'none' END AS exposure,
             count(*) AS visits, CAST(sum(purchase) AS BIGINT) AS purchase_visits FROM vs GROUP BY 1, 2),
r AS (SELECT *, 100.0 * purchase_visits / visits AS purchase_rate_pct FROM g)
SELECT r.campaign_name, r.exposure, r.visits, r.purchase_visits, r.purchase_rate_pct, r.purchase_rate_pct - b.purchase_rate_pct AS uplift_pct
FROM r LEFT JOIN r b ON b.exposure = 'none' AND r.campaign_name IS NOT DISTINCT FROM b.campaign_name
