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
top AS (SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY avg_composition DESC) AS INTEGER) AS month_rank FROM ac) WHERE month_rank <= 10),
m AS (SELECT month_start, max(avg_composition) AS max_avg, arg_max(interest_id, (avg_composition, -interest_id)) AS leader FROM ac GROUP BY 1),
w AS (SELECT *, sum(CAST(round(max_avg * 100) AS BIGINT)) OVER (ORDER BY month_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
             count(*) OVER (ORDER BY month_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3,
             lag(leader, 1) OVER (ORDER BY month_start) AS prev1_leader, lag(max_avg, 1) OVER (ORDER BY month_start) AS prev1_max,
             lag(leader, 2) OVER (ORDER BY month_start) AS prev2_leader, lag(max_avg, 2) OVER (ORDER BY month_start) AS prev2_max FROM m)
SELECT month_start, leader, max_avg, (sign(s3) * (((200 * abs(s3) + (100 * n3)) // (2 * (100 * n3))) / 100.0)) AS moving_avg_3m, prev1_leader, prev1_max, prev2_leader, prev2_max
FROM w WHERE month_start >= DATE '2018-09-01'
