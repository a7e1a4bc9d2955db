SELECT inventory_id, set_num, quantity, inserted_at FROM inventory_sets
