SELECT id AS theme_id, name AS theme_name, parent_id, inserted_at FROM themes
