SELECT id AS inventory_id, version AS inventory_version, set_num, inserted_at FROM inventories
