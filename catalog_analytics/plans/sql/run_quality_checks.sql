-- uses: stage_themes, stage_colors, stage_parts, stage_sets, stage_inventories, stage_part_relationships, stage_inventory_parts, stage_inventory_sets, stage_reviews, stage_prices, dedupe_set_prices, enrich_reviews, set_review_price_mart
SELECT model, column_name, "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 'stage_themes' AS model, 'theme_id' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE theme_id IS NULL) AS failures FROM stage_themes
  UNION ALL SELECT 'stage_themes', 'theme_id', 'unique', (SELECT count(*) FROM (SELECT theme_id FROM stage_themes WHERE theme_id IS NOT NULL GROUP BY theme_id HAVING count(*) > 1))
  UNION ALL SELECT 'stage_colors' AS model, 'color_id' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE color_id IS NULL) AS failures FROM stage_colors
  UNION ALL SELECT 'stage_colors', 'color_id', 'unique', (SELECT count(*) FROM (SELECT color_id FROM stage_colors WHERE color_id IS NOT NULL GROUP BY color_id HAVING count(*) > 1))
  UNION ALL SELECT 'stage_parts' AS model, 'part_num' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE part_num IS NULL) AS failures FROM stage_parts
  UNION ALL SELECT 'stage_parts', 'part_num', 'unique', (SELECT count(*) FROM (SELECT part_num FROM stage_parts WHERE part_num IS NOT NULL GROUP BY part_num HAVING count(*) > 1))
  UNION ALL SELECT 'stage_sets' AS model, 'set_num' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE set_num IS NULL) AS failures FROM stage_sets
  UNION ALL SELECT 'stage_sets', 'set_num', 'unique', (SELECT count(*) FROM (SELECT set_num FROM stage_sets WHERE set_num IS NOT NULL GROUP BY set_num HAVING count(*) > 1))
  UNION ALL SELECT 'stage_inventories' AS model, 'inventory_id' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE inventory_id IS NULL) AS failures FROM stage_inventories
  UNION ALL SELECT 'stage_inventories', 'inventory_id', 'unique', (SELECT count(*) FROM (SELECT inventory_id FROM stage_inventories WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING count(*) > 1))
  UNION ALL SELECT 'set_review_price_mart' AS model, 'set_num' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE set_num IS NULL) AS failures FROM set_review_price_mart
  UNION ALL SELECT 'set_review_price_mart', 'set_num', 'unique', (SELECT count(*) FROM (SELECT set_num FROM set_review_price_mart WHERE set_num IS NOT NULL GROUP BY set_num HAVING count(*) > 1))
  UNION ALL SELECT 'stage_part_relationships' AS model, 'rel_type' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE rel_type IS NULL) AS failures FROM stage_part_relationships
  UNION ALL SELECT 'stage_inventory_parts' AS model, 'inventory_id' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE inventory_id IS NULL) AS failures FROM stage_inventory_parts
  UNION ALL SELECT 'stage_inventory_sets' AS model, 'inventory_id' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE inventory_id IS NULL) AS failures FROM stage_inventory_sets
  UNION ALL SELECT 'stage_reviews' AS model, 'set_num' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE set_num IS NULL) AS failures FROM stage_reviews
  UNION ALL SELECT 'stage_prices' AS model, 'set_num' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE set_num IS NULL) AS failures FROM stage_prices
  UNION ALL SELECT 'dedupe_set_prices' AS model, 'set_num' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE set_num IS NULL) AS failures FROM dedupe_set_prices
  UNION ALL SELECT 'enrich_reviews' AS model, 'set_num' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE set_num IS NULL) AS failures FROM enrich_reviews
)
