WITH closed AS (SELECT region_id, CAST(end_date - start_date AS BIGINT) AS days FROM customer_nodes WHERE end_date <> DATE '9999-12-31')
SELECT count(*) AS closed_stints, (sign(sum(days)) * (((20 * abs(sum(days)) + (count(*))) // (2 * (count(*)))) / 10.0)) AS avg_days FROM closed
