WITH s AS (SELECT DISTINCT * FROM subscriptions)
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, count(*) AS trials FROM s WHERE plan_id = 0 GROUP BY 1
