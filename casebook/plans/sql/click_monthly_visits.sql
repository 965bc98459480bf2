SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start, count(DISTINCT visit_id) AS visits FROM site_events GROUP BY 1
