SELECT region_id, count(DISTINCT node_id) AS nodes FROM customer_nodes GROUP BY region_id
