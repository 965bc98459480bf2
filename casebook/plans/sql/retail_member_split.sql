WITH t AS (SELECT txn_id, bool_or(member) AS m FROM basket_lines GROUP BY txn_id),
     a AS (SELECT count(*) AS tot FROM t)
SELECT m AS member, count(*) AS transactions, (((20000 * (count(*)) + (any_value(tot))) // (2 * (any_value(tot)))) / 100.0) AS pct
FROM t, a GROUP BY m
