SELECT inventory_id, part_num, color_id, quantity, is_spare, img_url, inserted_at FROM inventory_parts
