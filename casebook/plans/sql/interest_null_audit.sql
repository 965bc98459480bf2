WITH n AS (SELECT count(*) AS t,
  count(*) FILTER (WHERE _month IS NULL) AS c1, count(*) FILTER (WHERE _year IS NULL) AS c2, count(*) FILTER (WHERE month_year IS NULL) AS c3,
  count(*) FILTER (WHERE interest_id IS NULL) AS c4, count(*) FILTER (WHERE composition IS NULL) AS c5, count(*) FILTER (WHERE index_value IS NULL) AS c6,
  count(*) FILTER (WHERE ranking IS NULL) AS c7, count(*) FILTER (WHERE percentile_ranking IS NULL) AS c8 FROM interest_metrics),
l AS (SELECT '_month' AS column_name, c1 AS null_rows, t FROM n UNION ALL SELECT '_year', c2, t FROM n UNION ALL SELECT 'month_year', c3, t FROM n
      UNION ALL SELECT 'interest_id', c4, t FROM n UNION ALL SELECT 'composition', c5, t FROM n UNION ALL SELECT 'index_value', c6, t FROM n
      UNION ALL SELECT 'ranking', c7, t FROM n UNION ALL SELECT 'percentile_ranking', c8, t FROM n)
SELECT column_name, null_rows, (((20000 * (null_rows) + (t)) // (2 * (t))) / 100.0) AS null_pct FROM l
