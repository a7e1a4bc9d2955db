-- uses: latest_set_inventories
SELECT l.set_num, p.*, coalesce(lower(trim(p.is_spare)) IN ('true', 't'), false) AS spare
FROM inventory_parts p JOIN latest_set_inventories l ON l.inventory_id = p.inventory_id
