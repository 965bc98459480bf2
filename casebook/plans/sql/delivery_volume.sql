SELECT count(*) AS pizzas, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers FROM pizza_orders
