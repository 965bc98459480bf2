WITH owned AS (SELECT DISTINCT user_id, cookie_id FROM users WHERE cookie_id IN (SELECT cookie_id FROM site_events)),
per AS (SELECT user_id, count(*) AS c FROM owned GROUP BY user_id)
SELECT count(*) AS users, ((200 * sum(c) + count(*)) // (2 * count(*))) / 100.0 AS avg_cookies FROM per
