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
  FROM okl),
r0 AS (SELECT DISTINCT * FROM runner_orders),
r1 AS (SELECT order_id, runner_id, CASE WHEN pickup_time IS NULL OR trim(pickup_time) = '' OR lower(trim(pickup_time)) = 'null' THEN NULL ELSE lower(trim(pickup_time)) END AS pt, CASE WHEN distance IS NULL OR trim(distance) = '' OR lower(trim(distance)) = 'null' THEN NULL ELSE lower(trim(distance)) END AS ds, CASE WHEN duration IS NULL OR trim(duration) = '' OR lower(trim(duration)) = 'null' THEN NULL ELSE lower(trim(duration)) END AS du,
              CASE WHEN cancellation IS NULL OR trim(cancellation) = '' OR lower(trim(cancellation)) = 'null' THEN NULL ELSE trim(cancellation) END AS cancellation,
              count(*) OVER (PARTITION BY order_id) AS versions FROM r0),
runs AS (
  SELECT order_id, runner_id, try_strptime(pt, '%Y-%m-%d %H:%M:%S') AS pickup_time,
         CAST(regexp_extract(ds, '^([0-9]+(\.[0-9]+)?)\s*(km)?$', 1) AS DECIMAL(18,2)) AS distance_km,
         CAST(regexp_extract(du, '^([0-9]+)\s*(mins?|minutes?|minute\(s\))?$', 1) AS INTEGER) AS duration_min,
         cancellation, cancellation IS NULL AS delivered
  FROM r1
  WHERE versions = 1 AND (pt IS NULL OR try_strptime(pt, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
    AND (ds IS NULL OR regexp_matches(ds, '^([0-9]+(\.[0-9]+)?)\s*(km)?$'))
    AND (du IS NULL OR regexp_matches(du, '^([0-9]+)\s*(mins?|minutes?|minute\(s\))?$'))),
dl AS (SELECT l.*, r.runner_id FROM lines l JOIN runs r USING (order_id) WHERE r.delivered),
facts AS (SELECT order_id, count(*) AS pizzas, min(customer_id) AS customer_id, min(order_time) AS order_time FROM lines GROUP BY 1),
waits AS (SELECT r.runner_id, f.pizzas, date_diff('microsecond', f.order_time, r.pickup_time) AS us
          FROM runs r JOIN facts f USING (order_id) WHERE r.delivered AND r.pickup_time IS NOT NULL)
SELECT count(*) FILTER (WHERE len(exclusion_ids) > 0 AND len(extra_ids) > 0) AS pizzas FROM dl
