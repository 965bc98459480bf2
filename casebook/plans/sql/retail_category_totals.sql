SELECT p.category_id, p.category_name, CAST(sum(l.qty) AS BIGINT) AS total_qty,
       CAST(sum(l.qty * l.price) AS BIGINT) AS revenue,
       CAST(CAST(sum(l.qty * l.price * l.discount) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS discount
FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id
GROUP BY p.category_id, p.category_name
