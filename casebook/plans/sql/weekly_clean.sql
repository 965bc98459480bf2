WITH w AS (
  SELECT DISTINCT * FROM weekly_sales),
c AS (
  SELECT try_strptime(trim(week_date), '%d/%m/%y')::DATE AS d, *, 
         CASE WHEN trim(segment) IS NULL OR trim(segment) = '' OR lower(trim(segment)) = 'null' THEN 'unknown' ELSE trim(segment) END AS seg
  FROM w),
weeks AS (
  SELECT d AS week_date, CAST((dayofyear(d) - 1) // 7 + 1 AS INTEGER) AS week_number, CAST(month(d) AS INTEGER) AS month_number,
         CAST(year(d) AS INTEGER) AS calendar_year, region, platform, seg AS segment,
         CASE right(seg, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged' WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
         CASE left(seg, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic,
         customer_type, transactions, sales,
         CASE WHEN transactions = 0 THEN NULL ELSE sign(sales) * (((200 * abs(sales) + transactions) // (2 * transactions)) / 100.0) END AS avg_transaction
  FROM c WHERE d IS NOT NULL)
SELECT * FROM weeks
