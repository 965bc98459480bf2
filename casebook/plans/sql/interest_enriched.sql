WITH clean AS (
  SELECT DISTINCT *, CAST(try_strptime('01-' || trim(month_year), '%d-%m-%Y') AS DATE) AS month_start,
         TRY_CAST(trim(interest_id) AS BIGINT) AS id
  FROM interest_metrics)
SELECT month_start, m.id AS interest_id, composition, index_value, ranking, percentile_ranking,
       interest_name, interest_summary, created_at, last_modified
FROM clean m JOIN interest_map d ON d.id = m.id
WHERE month_start IS NOT NULL
