WITH b AS (
  SELECT DISTINCT l.txn_id, p.product_name AS item
  FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id),
c AS (
  SELECT x.item AS product_1, y.item AS product_2, z.item AS product_3, count(*) AS frequency
  FROM b x JOIN b y ON x.txn_id = y.txn_id AND x.item < y.item
           JOIN b z ON y.txn_id = z.txn_id AND y.item < z.item
  GROUP BY ALL)
SELECT product_1, product_2, product_3, CAST(frequency AS BIGINT) AS frequency FROM c
WHERE frequency = (SELECT max(frequency) FROM c)
