WITH raw AS (
  SELECT *, CASE WHEN exclusions IS NULL OR trim(exclusions) = '' OR lower(trim(exclusions)) = 'null' THEN []::VARCHAR[]
            ELSE list_filter(list_transform(string_split(trim(exclusions), ','), lambda x: trim(x)), lambda x: x <> '') END AS ex_t, CASE WHEN extras IS NULL OR trim(extras) = '' OR lower(trim(extras)) = 'null' THEN []::VARCHAR[]
            ELSE list_filter(list_transform(string_split(trim(extras), ','), lambda x: trim(x)), lambda x: x <> '') END AS et_t FROM pizza_orders),
okl AS (
  SELECT * FROM raw WHERE list_bool_and(list_transform(ex_t, lambda x: regexp_matches(x, '^[+-]?[0-9]+$'))) IS NOT FALSE
                      AND list_bool_and(list_transform(et_t, lambda x: regexp_matches(x, '^[+-]?[0-9]+$'))) IS NOT FALSE),
lines AS (
  SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY pizza_id NULLS FIRST, exclusions NULLS FIRST, extras NULLS FIRST, customer_id NULLS FIRST, order_time NULLS FIRST) AS INTEGER) AS line_no,
         customer_id, pizza_id, list_transform(ex_t, lambda x: CAST(x AS INTEGER)) AS exclusion_ids, list_transform(et_t, lambda x: CAST(x AS INTEGER)) AS extra_ids, order_time
  FROM okl)
SELECT * FROM lines
