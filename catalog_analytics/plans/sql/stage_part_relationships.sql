SELECT rel_type, child_part_num, parent_part_num, inserted_at FROM part_relationships
