WITH ledger AS (
  SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount,
         CAST(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN txn_amount ELSE -txn_amount END AS BIGINT) AS signed_amount
  FROM customer_transactions
  WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL),
d AS (SELECT customer_id, txn_date AS day, sum(signed_amount) AS flow FROM ledger GROUP BY ALL),
lastd AS (SELECT max(day) AS z, min(day) AS a0 FROM d),
firsts AS (SELECT customer_id, min(day) AS a FROM d GROUP BY ALL),
cal AS (SELECT customer_id, CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS day FROM firsts, lastd),
c AS (SELECT cal.customer_id, cal.day, sum(coalesce(d.flow, 0)) OVER (PARTITION BY cal.customer_id ORDER BY cal.day) AS closing
      FROM cal LEFT JOIN d USING (customer_id, day)),
c2 AS (SELECT *, coalesce(sum(closing) OVER (PARTITION BY customer_id ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) / 30.0 AS avg30,
              CAST(date_trunc('month', day) AS DATE) AS month_start FROM c),
pm AS (SELECT customer_id, month_start, max(greatest(avg30, 0)) AS a30, max(greatest(closing, 0)) AS rt, arg_max(closing, day) AS endc FROM c2 GROUP BY ALL),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', a0), date_trunc('month', z), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM lastd),
eo AS (SELECT CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start, sum(greatest(endc, 0)) AS e FROM pm GROUP BY 1),
ro AS (SELECT month_start, sum(a30) AS a30, sum(rt) AS rt FROM pm GROUP BY 1)
SELECT months.month_start, CAST(coalesce(eo.e, 0) AS BIGINT) AS month_end_option, CAST(coalesce(ro.a30, 0) AS DOUBLE) AS avg30_option,
       CAST(coalesce(ro.rt, 0) AS BIGINT) AS realtime_option
FROM months LEFT JOIN eo USING (month_start) LEFT JOIN ro USING (month_start)
