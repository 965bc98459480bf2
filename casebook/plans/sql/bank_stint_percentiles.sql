WITH closed AS (SELECT region_id, CAST(end_date - start_date AS BIGINT) AS days FROM customer_nodes WHERE end_date <> DATE '9999-12-31')
SELECT region_id, quantile_cont(days, 0.5) AS p50_days, quantile_cont(days, 0.8) AS p80_days, quantile_cont(days, 0.95) AS p95_days
FROM closed GROUP BY region_id
