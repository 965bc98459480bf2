WITH t AS (SELECT txn_id, sum(qty * price) AS r FROM basket_lines GROUP BY txn_id)
SELECT quantile_cont(r, 0.25) AS p25, quantile_cont(r, 0.5) AS p50, quantile_cont(r, 0.75) AS p75 FROM t
