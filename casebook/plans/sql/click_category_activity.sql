WITH ev AS (SELECT DISTINCT * FROM site_events),
pp AS (SELECT page_id, count(*) FILTER (WHERE event_type = 1) AS v, count(*) FILTER (WHERE event_type = 2) AS c FROM ev GROUP BY 1)
SELECT h.product_category, CAST(coalesce(sum(v), 0) AS BIGINT) AS page_views, CAST(coalesce(sum(c), 0) AS BIGINT) AS cart_adds
FROM page_hierarchy h LEFT JOIN pp USING (page_id) WHERE h.product_category IS NOT NULL GROUP BY 1
