SELECT id AS color_id, name AS color_name, rgb AS rgb_code, is_trans, inserted_at FROM colors
