SELECT part_num, name AS part_name, part_cat_id, part_material, inserted_at FROM parts
