WITH im AS (SELECT DISTINCT * FROM interest_metrics),
panel AS (
  SELECT CAST(try_strptime('01-' || trim(month_year), '%d-%m-%Y') AS DATE) AS month_start,
         CAST(trim(interest_id) AS BIGINT) AS interest_id, composition, index_value, ranking, percentile_ranking
  FROM im
  WHERE month_year IS NOT NULL AND try_strptime('01-' || trim(month_year), '%d-%m-%Y') IS NOT NULL
    AND interest_id IS NOT NULL AND regexp_matches(trim(interest_id), '^[0-9]+$')),
rc AS (SELECT interest_id, count(*) AS rows, count(DISTINCT month_start) AS total_months FROM panel GROUP BY 1),
est AS (SELECT * FROM panel WHERE interest_id IN (SELECT interest_id FROM rc WHERE total_months >= 6)),
vol AS (SELECT interest_id, round(stddev_samp(percentile_ranking), 2) AS stddev_pct FROM est GROUP BY 1 HAVING stddev_samp(percentile_ranking) IS NOT NULL),
mv AS (SELECT interest_id, stddev_pct FROM (SELECT *, rank() OVER (ORDER BY stddev_pct DESC) AS r FROM vol) WHERE r <= 5),
x AS (SELECT p.*, mv.stddev_pct, min(percentile_ranking) OVER (PARTITION BY p.interest_id) AS lo, max(percentile_ranking) OVER (PARTITION BY p.interest_id) AS hi
      FROM panel p JOIN mv USING (interest_id))
SELECT DISTINCT interest_id, 'min' AS extreme, month_start, percentile_ranking, stddev_pct FROM x WHERE percentile_ranking = lo
UNION SELECT DISTINCT interest_id, 'max', month_start, percentile_ranking, stddev_pct FROM x WHERE percentile_ranking = hi
