-- uses: latest_set_inventories, current_lines
WITH q AS (SELECT set_num, sum(quantity) AS qty FROM current_lines WHERE NOT spare GROUP BY set_num)
SELECT c.set_num, c.num_parts, CAST(coalesce(q.qty, 0) AS BIGINT) AS inventory_quantity,
       CAST(coalesce(q.qty, 0) - c.num_parts AS BIGINT) AS difference,
       (coalesce(q.qty, 0) - c.num_parts) = 0 AS matches
FROM catalog_sets c LEFT JOIN q ON q.set_num = c.set_num
WHERE c.set_num IN (SELECT set_num FROM inventories)
