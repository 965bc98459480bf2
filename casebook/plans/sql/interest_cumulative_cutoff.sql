WITH im AS (SELECT DISTINCT * FROM interest_metrics),
panel AS (
  SELECT CAST(try_strptime('01-' || trim(month_year), '%d-%m-%Y') AS DATE) AS month_start,
         CAST(trim(interest_id) AS BIGINT) AS interest_id, composition, index_value, ranking, percentile_ranking
  FROM im
  WHERE month_year IS NOT NULL AND try_strptime('01-' || trim(month_year), '%d-%m-%Y') IS NOT NULL
    AND interest_id IS NOT NULL AND regexp_matches(trim(interest_id), '^[0-9]+$')),
rc AS (SELECT interest_id, count(*) AS rows, count(DISTINCT month_start) AS total_months FROM panel GROUP BY 1),
per AS (SELECT total_months, count(*) AS interests FROM rc GROUP BY 1),
cum AS (SELECT *, sum(interests) OVER (ORDER BY total_months DESC) AS c, sum(interests) OVER () AS a FROM per),
cc AS (SELECT total_months, interests, (((20000 * (c) + (a)) // (2 * (a))) / 100.0) AS cumulative_pct,
              coalesce(total_months = max(CASE WHEN c * 10 > a * 9 THEN total_months END) OVER (), false) AS passes_90 FROM cum),
cutoff AS (SELECT max(total_months) FILTER (WHERE passes_90) AS cut FROM cc)
SELECT * FROM cc
