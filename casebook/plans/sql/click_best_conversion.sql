WITH ev AS (SELECT DISTINCT * FROM site_events),
buyers AS (SELECT DISTINCT visit_id FROM ev WHERE event_type = 3),
pp AS (SELECT page_id, count(*) FILTER (WHERE event_type = 1) AS v, count(*) FILTER (WHERE event_type = 2) AS c,
              count(*) FILTER (WHERE event_type = 2 AND visit_id IN (SELECT visit_id FROM buyers)) AS p
       FROM ev WHERE page_id IS NOT NULL GROUP BY page_id),
funnel AS (SELECT h.product_id, h.page_name AS product_name, h.product_category,
                  CAST(coalesce(v, 0) AS BIGINT) AS views, CAST(coalesce(c, 0) AS BIGINT) AS cart_adds,
                  CAST(coalesce(p, 0) AS BIGINT) AS purchased, CAST(coalesce(c, 0) - coalesce(p, 0) AS BIGINT) AS abandoned
           FROM page_hierarchy h LEFT JOIN pp USING (page_id) WHERE h.product_id IS NOT NULL),
r AS (SELECT product_id, product_name, purchased, views, CASE WHEN views = 0 THEN NULL ELSE (((20000 * (purchased) + (views)) // (2 * (views))) / 100.0) END AS conversion_pct FROM funnel)
SELECT * FROM r WHERE conversion_pct = (SELECT max(conversion_pct) FROM r)
