SELECT customer_id, pizza_id, count(*) AS pizzas FROM pizza_orders GROUP BY 1, 2
