SELECT count(*) AS nodes FROM (SELECT DISTINCT region_id, node_id FROM customer_nodes WHERE region_id IS NOT NULL AND node_id IS NOT NULL)
