WITH ev AS (SELECT DISTINCT * FROM site_events),
v AS (SELECT page_id, count(*) AS views FROM ev WHERE event_type = 1 AND page_id IS NOT NULL GROUP BY 1),
r AS (SELECT v.page_id, h.page_name, v.views, CAST(rank() OVER (ORDER BY v.views DESC) AS INTEGER) AS page_rank
      FROM v LEFT JOIN page_hierarchy h USING (page_id))
SELECT * FROM r WHERE page_rank <= 3
