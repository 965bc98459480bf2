WITH t AS (SELECT count(DISTINCT visit_id) AS visits, count(DISTINCT visit_id) FILTER (WHERE event_type = 3) AS purchase_visits FROM site_events)
SELECT visits, purchase_visits, (((20000 * (purchase_visits) + (visits)) // (2 * (visits))) / 100.0) AS purchase_pct FROM t
