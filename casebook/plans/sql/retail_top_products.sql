SELECT p.product_id, p.product_name, CAST(sum(l.qty * l.price) AS BIGINT) AS revenue
FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id
GROUP BY p.product_id, p.product_name
ORDER BY revenue DESC, p.product_id LIMIT 3
