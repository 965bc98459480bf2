WITH im AS (SELECT DISTINCT * FROM interest_metrics),
panel AS (
  SELECT CAST(try_strptime('01-' || trim(month_year), '%d-%m-%Y') AS DATE) AS month_start,
         CAST(trim(interest_id) AS BIGINT) AS interest_id, composition, index_value, ranking, percentile_ranking
  FROM im
  WHERE month_year IS NOT NULL AND try_strptime('01-' || trim(month_year), '%d-%m-%Y') IS NOT NULL
    AND interest_id IS NOT NULL AND regexp_matches(trim(interest_id), '^[0-9]+$')),
rc AS (SELECT interest_id, count(*) AS rows, count(DISTINCT month_start) AS total_months FROM panel GROUP BY 1),
ac AS (SELECT month_start, interest_id,
              sign(composition) * ((2 * 100 * abs(CAST(round(composition * 1000000) AS HUGEINT)) + abs(CAST(round(index_value * 1000000) AS HUGEINT))) // (2 * abs(CAST(round(index_value * 1000000) AS HUGEINT)))) * sign(index_value) / 100.0 AS avg_composition
       FROM panel WHERE index_value IS NOT NULL AND index_value <> 0),
top AS (SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY avg_composition DESC) AS INTEGER) AS month_rank FROM ac) WHERE month_rank <= 10)
SELECT month_start, (sign(sum(CAST(round(avg_composition * 100) AS BIGINT))) * (((200 * abs(sum(CAST(round(avg_composition * 100) AS BIGINT))) + (100 * count(*))) // (2 * (100 * count(*)))) / 100.0)) AS mean_avg_composition FROM top GROUP BY 1
