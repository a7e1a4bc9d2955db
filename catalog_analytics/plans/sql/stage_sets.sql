SELECT set_num, name AS set_name, year AS release_year, theme_id, num_parts, img_url, inserted_at
FROM catalog_sets
