WITH t AS (SELECT txn_id, bool_or(member) AS m, sum(qty * price) AS r FROM basket_lines GROUP BY txn_id)
SELECT m AS member, count(*) AS transactions, (((200 * (sum(r)) + (count(*))) // (2 * (count(*)))) / 100.0) AS avg_revenue
FROM t GROUP BY m
