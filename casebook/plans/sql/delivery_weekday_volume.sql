SELECT CAST(dayofweek(order_time) AS INTEGER) AS weekday_no, dayname(order_time) AS weekday_name, count(*) AS pizzas FROM pizza_orders GROUP BY 1, 2
