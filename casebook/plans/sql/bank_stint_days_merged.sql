WITH f AS (SELECT *, CASE WHEN lag(node_id) OVER w IS NULL OR lag(node_id) OVER w <> node_id OR lag(region_id) OVER w <> region_id THEN 1 ELSE 0 END AS new
      FROM customer_nodes WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, end_date)),
g AS (SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY start_date, end_date ROWS UNBOUNDED PRECEDING) AS stay FROM f),
st AS (SELECT customer_id, stay, min(start_date) AS a, max(end_date) AS b FROM g GROUP BY ALL)
SELECT count(*) AS stays, (sign(sum(b - a)) * (((20 * abs(sum(b - a)) + (count(*))) // (2 * (count(*)))) / 10.0)) AS avg_days FROM st WHERE b <> DATE '9999-12-31'
