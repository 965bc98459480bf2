WITH RECURSIVE baskets AS (
  SELECT items, count(*) AS n FROM (
    SELECT list_sort(list(DISTINCT prod_id)) AS items FROM basket_lines
    WHERE prod_id IN (SELECT product_id FROM product_details) GROUP BY txn_id)
  GROUP BY items),
parts AS (
  SELECT items AS rest, CAST([] AS VARCHAR[]) AS chosen, n FROM baskets
  UNION ALL
  SELECT rest[i + 1:], list_append(chosen, rest[i]), n
  FROM (SELECT *, unnest(range(1, len(rest) + 1)) AS i FROM parts)),
sets AS (
  SELECT chosen, sum(n) AS n FROM parts GROUP BY chosen
  HAVING 100 * sum(n) >= (SELECT sum(n) FROM baskets)),
rules AS (SELECT chosen, n, unnest(chosen) AS further FROM sets WHERE len(chosen) > 1)
SELECT array_to_string(a.chosen, ',') AS if_bought, further AS then_bought, CAST(r.n AS BIGINT) AS baskets,
       r.n / a.n AS confidence, (r.n / a.n) / (b.n / (SELECT sum(n) FROM baskets)) AS lift
FROM rules r JOIN sets a ON a.chosen = list_filter(r.chosen, lambda x: x <> r.further) JOIN sets b ON b.chosen = [r.further]
