SELECT DATE '2021-01-01' + 7 * CAST(floor((registration_date - DATE '2021-01-01') / 7.0) AS INT) AS week_start, count(DISTINCT runner_id) AS runners
FROM runners WHERE registration_date IS NOT NULL GROUP BY 1
