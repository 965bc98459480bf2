SELECT CAST(hour(order_time) AS INTEGER) AS order_hour, count(*) AS pizzas FROM pizza_orders GROUP BY 1
