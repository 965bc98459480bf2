SELECT CAST(try_strptime('01-' || trim(month_year), '%d-%m-%Y') AS DATE) AS month_start, count(*) AS rows FROM interest_metrics GROUP BY 1
