WITH d AS (SELECT customer_id, min(start_date) FILTER (WHERE plan_id = 3) - min(start_date) FILTER (WHERE plan_id = 0) AS days FROM subscriptions GROUP BY ALL HAVING days IS NOT NULL)
SELECT CAST(floor(days / 30) AS BIGINT) AS bucket,
       CAST(CAST(floor(days / 30) AS BIGINT) * 30 AS VARCHAR) || ' - ' || CAST(CAST(floor(days / 30) AS BIGINT) * 30 + 29 AS VARCHAR) || ' days' AS bucket_label,
       count(*) AS customers
FROM d GROUP BY 1, 2
