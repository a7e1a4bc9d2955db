-- uses: latest_set_inventories, current_lines
SELECT l.part_num, l.color_id, min(l.set_num) AS set_num, CAST(sum(l.quantity) AS BIGINT) AS quantity
FROM current_lines l WHERE NOT l.spare AND l.set_num IN (SELECT set_num FROM catalog_sets)
GROUP BY l.part_num, l.color_id
HAVING count(DISTINCT l.set_num) = 1
