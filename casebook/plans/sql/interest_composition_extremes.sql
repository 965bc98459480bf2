WITH im AS (SELECT DISTINCT * FROM interest_metrics),
panel AS (
  SELECT CAST(try_strptime('01-' || trim(month_year), '%d-%m-%Y') AS DATE) AS month_start,
         CAST(trim(interest_id) AS BIGINT) AS interest_id, composition, index_value, ranking, percentile_ranking
  FROM im
  WHERE month_year IS NOT NULL AND try_strptime('01-' || trim(month_year), '%d-%m-%Y') IS NOT NULL
    AND interest_id IS NOT NULL AND regexp_matches(trim(interest_id), '^[0-9]+$')),
rc AS (SELECT interest_id, count(*) AS rows, count(DISTINCT month_start) AS total_months FROM panel GROUP BY 1),
est AS (SELECT * FROM panel WHERE interest_id IN (SELECT interest_id FROM rc WHERE total_months >= 6)),
mx AS (SELECT interest_id, max(composition) AS max_composition FROM est GROUP BY 1),
mm AS (SELECT e.interest_id, min(e.month_start) AS month_start, any_value(mx.max_composition) AS max_composition FROM est e JOIN mx ON e.interest_id = mx.interest_id AND e.composition = mx.max_composition GROUP BY 1),
r AS (SELECT *, rank() OVER (ORDER BY max_composition DESC) AS t, rank() OVER (ORDER BY max_composition ASC) AS b FROM mm)
SELECT interest_id, month_start, max_composition, CASE WHEN t <= 10 AND b <= 10 THEN 'both' WHEN t <= 10 THEN 'top' ELSE 'bottom' END AS side
FROM r WHERE t <= 10 OR b <= 10
