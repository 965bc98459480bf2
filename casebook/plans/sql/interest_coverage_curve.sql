WITH im AS (SELECT DISTINCT * FROM interest_metrics),
panel AS (
  SELECT CAST(try_strptime('01-' || trim(month_year), '%d-%m-%Y') AS DATE) AS month_start,
         CAST(trim(interest_id) AS BIGINT) AS interest_id, composition, index_value, ranking, percentile_ranking
  FROM im
  WHERE month_year IS NOT NULL AND try_strptime('01-' || trim(month_year), '%d-%m-%Y') IS NOT NULL
    AND interest_id IS NOT NULL AND regexp_matches(trim(interest_id), '^[0-9]+$')),
rc AS (SELECT interest_id, count(*) AS rows, count(DISTINCT month_start) AS total_months FROM panel GROUP BY 1),
cov AS (SELECT interest_id, CASE WHEN total_months = (SELECT count(DISTINCT month_start) FROM panel) THEN 'complete' ELSE 'incomplete' END AS coverage FROM rc),
g AS (SELECT coverage, month_start, sum(CAST(composition AS DECIMAL(18,6))) AS c FROM panel JOIN cov USING (interest_id) GROUP BY 1, 2),
h AS (SELECT *, sum(c) OVER (PARTITION BY coverage ORDER BY month_start) AS cc, sum(c) OVER (PARTITION BY coverage) AS tot FROM g)
SELECT coverage, month_start, CAST(c AS DOUBLE) AS composition, CAST(cc AS DOUBLE) AS cum_composition,
       (((20000 * (CAST(cc * 1000000 AS HUGEINT)) + (CAST(tot * 1000000 AS HUGEINT))) // (2 * (CAST(tot * 1000000 AS HUGEINT)))) / 100.0) AS cum_pct FROM h
