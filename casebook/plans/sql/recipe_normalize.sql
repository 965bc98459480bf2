WITH r AS (SELECT DISTINCT item_id AS pizza_id, item_name AS pizza_name, TRY_CAST(trim(unnest(string_split(toppings, ','))) AS BIGINT) AS topping_id
           FROM pizza_menu WHERE item_type = 'pizza')
SELECT pizza_id, pizza_name, topping_id, t.item_name AS topping_name
FROM r LEFT JOIN pizza_menu t ON t.item_type = 'topping' AND t.item_id = topping_id WHERE topping_id IS NOT NULL
