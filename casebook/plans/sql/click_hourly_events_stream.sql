WITH ev AS (SELECT DISTINCT * FROM site_events)
SELECT date_trunc('hour', event_time) AS window_start, event_type, count(*) AS events, count(DISTINCT visit_id) AS visits
FROM ev GROUP BY 1, 2
