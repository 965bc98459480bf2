WITH r0 AS (SELECT DISTINCT * FROM runner_orders),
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
    AND (du IS NULL OR regexp_matches(du, '^([0-9]+)\s*(mins?|minutes?|minute\(s\))?$')))
SELECT * FROM runs
