SELECT l.txn_id, l.prod_id, l.qty, l.price, l.discount, l.member, l.start_txn_time,
       CAST(l.qty * l.price AS BIGINT) AS line_total,
       CAST(CAST(l.qty * l.price * l.discount AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS discount_amount,
       p.product_name, p.segment_name, p.category_name,
       p.product_id IS NOT NULL AS known_product
FROM basket_lines l LEFT JOIN product_details p ON l.prod_id = p.product_id
