WITH pieces AS (
  SELECT item_id, item_name, TRY_CAST(trim(unnest(string_split(toppings, ','))) AS BIGINT) AS topping
  FROM pizza_menu WHERE item_type = 'pizza'),
named AS (
  SELECT DISTINCT p.item_id, p.item_name, t.item_id AS topping, t.item_name AS topping_name
  FROM pieces p JOIN pizza_menu t ON t.item_type = 'topping' AND t.item_id = p.topping)
SELECT item_id AS pizza_id, item_name AS pizza_name, list(topping_name ORDER BY topping_name) AS ingredients
FROM named
GROUP BY item_id, item_name
