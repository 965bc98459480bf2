WITH ev AS (
  SELECT user_id, e.* FROM (SELECT DISTINCT * FROM site_events) e
  JOIN (SELECT DISTINCT user_id, cookie_id FROM users) USING (cookie_id)),
clicks AS (SELECT *, event_time AS click_time FROM ev WHERE event_type = 5),
bought AS (
  SELECT p.user_id, p.visit_id, p.sequence_number, p.event_time, p.page_id, p.cookie_id, max(c.event_time) AS click_time
  FROM ev p JOIN clicks c ON c.user_id = p.user_id AND c.event_time <= p.event_time
                         AND p.event_time <= c.event_time + INTERVAL 720 HOUR
  WHERE p.event_type = 3 GROUP BY ALL),
rows AS (
  SELECT click_time, user_id, true AS is_click, false AS returned FROM clicks
  UNION ALL
  SELECT click_time, user_id, false, visit_id NOT IN (SELECT visit_id FROM clicks) FROM bought),
times AS (
  SELECT t.click_time, arg_min(c.campaign_id, (-epoch(c.start_date), c.campaign_id)) AS campaign_id
  FROM (SELECT DISTINCT click_time FROM rows) t
  JOIN campaigns c ON c.start_date <= t.click_time AND t.click_time <= c.end_date GROUP BY t.click_time)
SELECT campaign_id, campaign_name, count(*) FILTER (WHERE is_click) AS clicks,
       count(DISTINCT user_id) FILTER (WHERE is_click) AS clickers,
       count(*) FILTER (WHERE NOT is_click) AS purchases,
       count(DISTINCT user_id) FILTER (WHERE NOT is_click) AS buyers,
       count(*) FILTER (WHERE returned) AS return_purchases
FROM rows LEFT JOIN times USING (click_time) LEFT JOIN campaigns USING (campaign_id)
GROUP BY campaign_id, campaign_name
