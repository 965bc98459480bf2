WITH ev AS (SELECT DISTINCT * FROM site_events)
SELECT e.*, CASE event_type WHEN 1 THEN 'Page View' WHEN 2 THEN 'Add to Cart' WHEN 3 THEN 'Purchase' WHEN 4 THEN 'Ad Impression' WHEN 5 THEN 'Ad Click' END AS event_name FROM ev e
WHERE e.event_type BETWEEN 1 AND 5 AND e.page_id IN (SELECT page_id FROM page_hierarchy)
