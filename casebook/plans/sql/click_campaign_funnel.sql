WITH ev AS (SELECT DISTINCT * FROM site_events),
x AS (SELECT c.products, e.event_type FROM ev e JOIN campaigns c ON c.start_date < e.event_time AND e.event_time < c.end_date),
g AS (SELECT products, count(*) FILTER (WHERE event_type = 1) AS views, count(*) FILTER (WHERE event_type = 2) AS cart_adds,
             count(*) FILTER (WHERE event_type = 3) AS purchases FROM x GROUP BY 1)
SELECT products, views, cart_adds, purchases, cart_adds - purchases AS abandoned FROM g WHERE views > 0 AND cart_adds > 0 AND purchases > 0
