-- Every customer's value is looked up again at every month's end and compared with the month before.
WITH changes AS (
    SELECT DISTINCT customer_id, plan_id, start_date,
           CASE plan_id WHEN 1 THEN 118.80 WHEN 2 THEN 238.80 WHEN 3 THEN 199.00 ELSE 0 END AS value
    FROM subscriptions WHERE plan_id BETWEEN 0 AND 4
), months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(start_date)), date_trunc('month', max(start_date)),
                                       INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM changes
), ends AS (
    SELECT month_start, customer_id, last(value ORDER BY start_date, plan_id) AS value
    FROM months JOIN changes ON start_date < month_start + INTERVAL 1 MONTH
    GROUP BY month_start, customer_id
), moves AS (
    SELECT *, coalesce(lag(value) OVER (PARTITION BY customer_id ORDER BY month_start), 0) AS before FROM ends
)
SELECT month_start,
       sum(before) AS opening,
       sum(CASE WHEN before = 0 THEN value ELSE 0 END) AS new_value,
       sum(CASE WHEN before > 0 AND value > before THEN value - before ELSE 0 END) AS expansion,
       sum(CASE WHEN value > 0 AND value < before THEN before - value ELSE 0 END) AS contraction,
       sum(CASE WHEN value = 0 THEN before ELSE 0 END) AS churned,
       sum(value) AS closing,
       count(*) FILTER (value > 0) AS paying_customers
FROM moves
GROUP BY month_start
