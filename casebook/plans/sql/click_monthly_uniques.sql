SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start, count(DISTINCT user_id) AS unique_users
FROM site_events JOIN users USING (cookie_id)
GROUP BY 1
