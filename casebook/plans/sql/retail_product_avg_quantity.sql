SELECT p.product_id, p.product_name, count(*) AS lines,
       (((200 * sum(l.qty) + count(*)) // (2 * count(*))) / 100.0) AS avg_quantity
FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id
GROUP BY p.product_id, p.product_name
