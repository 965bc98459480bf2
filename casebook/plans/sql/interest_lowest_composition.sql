WITH im AS (SELECT DISTINCT * FROM interest_metrics),
panel AS (
  SELECT CAST(try_strptime('01-' || trim(month_year), '%d-%m-%Y') AS DATE) AS month_start,
         CAST(trim(interest_id) AS BIGINT) AS interest_id, composition, index_value, ranking, percentile_ranking
  FROM im
  WHERE month_year IS NOT NULL AND try_strptime('01-' || trim(month_year), '%d-%m-%Y') IS NOT NULL
    AND interest_id IS NOT NULL AND regexp_matches(trim(interest_id), '^[0-9]+$')),
rc AS (SELECT interest_id, count(*) AS rows, count(DISTINCT month_start) AS total_months FROM panel GROUP BY 1),
est AS (SELECT * FROM panel WHERE interest_id IN (SELECT interest_id FROM rc WHERE total_months >= 6)),
a AS (SELECT interest_id, CAST(sum(CAST(composition AS DECIMAL(18,6))) * 1000000 AS HUGEINT) AS s, count(composition) AS n FROM est GROUP BY 1),
b AS (SELECT interest_id, sign(s) * (((200 * abs(s) + 1000000 * n) // (2000000 * n)) / 100.0) AS avg_composition FROM a)
SELECT interest_id, avg_composition FROM (SELECT *, rank() OVER (ORDER BY avg_composition) AS r FROM b) WHERE r <= 5
