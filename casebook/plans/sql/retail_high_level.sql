SELECT CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(sum(qty * price) AS BIGINT) AS gross_revenue,
       CAST(CAST(sum(qty * price * discount) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS total_discount
FROM basket_lines
