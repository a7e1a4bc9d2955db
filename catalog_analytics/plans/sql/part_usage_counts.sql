SELECT p.part_num, count(*) AS line_count, CAST(sum(p.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT p.inventory_id) AS inventory_count, count(DISTINCT i.set_num) AS set_count,
       count(DISTINCT p.color_id) AS color_count
FROM inventory_parts p LEFT JOIN inventories i ON i.id = p.inventory_id
GROUP BY p.part_num
