WITH s AS (SELECT DISTINCT * FROM subscriptions),
m AS (SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, sum(coalesce(CASE plan_id WHEN 0 THEN 0.00 WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 WHEN 3 THEN 199.00 END, 0)) AS revenue, count(*) FILTER (WHERE plan_id = 4) AS churns FROM s GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM m),
f AS (SELECT months.month_start, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue, CAST(coalesce(churns, 0) AS BIGINT) AS churns FROM months LEFT JOIN m USING (month_start)),
g AS (SELECT *, CAST(lag(revenue) OVER (ORDER BY month_start) * 100 AS BIGINT) AS pr, lag(churns) OVER (ORDER BY month_start) AS pc, CAST(revenue * 100 AS BIGINT) AS r100 FROM f)
SELECT month_start, revenue, churns,
       CASE WHEN pr IS NULL OR pr = 0 THEN NULL ELSE ((2000 * r100 + pr) // (2 * pr)) / 1000.0 END AS revenue_growth,
       CASE WHEN pc IS NULL OR pc = 0 THEN NULL ELSE ((2000 * churns + pc) // (2 * pc)) / 1000.0 END AS churn_growth
FROM g
