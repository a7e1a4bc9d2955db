SELECT 'catalog_sets.theme_id' AS reference, 'themes.id' AS target,
         CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM themes x WHERE x.id = r.theme_id)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT r.theme_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM themes x WHERE x.id = r.theme_id)) AS BIGINT) AS orphan_values,
         CAST(count(*) AS BIGINT) AS checked_rows
  FROM catalog_sets r WHERE r.theme_id IS NOT NULL
UNION ALL
SELECT 'themes.parent_id' AS reference, 'themes.id' AS target,
         CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM themes x WHERE x.id = r.parent_id)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT r.parent_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM themes x WHERE x.id = r.parent_id)) AS BIGINT) AS orphan_values,
         CAST(count(*) AS BIGINT) AS checked_rows
  FROM themes r WHERE r.parent_id IS NOT NULL
UNION ALL
SELECT 'inventories.set_num' AS reference, 'catalog_sets.set_num' AS target,
         CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM catalog_sets x WHERE x.set_num = r.set_num)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT r.set_num) FILTER (WHERE NOT EXISTS (SELECT 1 FROM catalog_sets x WHERE x.set_num = r.set_num)) AS BIGINT) AS orphan_values,
         CAST(count(*) AS BIGINT) AS checked_rows
  FROM inventories r WHERE r.set_num IS NOT NULL
UNION ALL
SELECT 'inventory_parts.inventory_id' AS reference, 'inventories.id' AS target,
         CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM inventories x WHERE x.id = r.inventory_id)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT r.inventory_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM inventories x WHERE x.id = r.inventory_id)) AS BIGINT) AS orphan_values,
         CAST(count(*) AS BIGINT) AS checked_rows
  FROM inventory_parts r WHERE r.inventory_id IS NOT NULL
UNION ALL
SELECT 'inventory_parts.part_num' AS reference, 'parts.part_num' AS target,
         CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM parts x WHERE x.part_num = r.part_num)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT r.part_num) FILTER (WHERE NOT EXISTS (SELECT 1 FROM parts x WHERE x.part_num = r.part_num)) AS BIGINT) AS orphan_values,
         CAST(count(*) AS BIGINT) AS checked_rows
  FROM inventory_parts r WHERE r.part_num IS NOT NULL
UNION ALL
SELECT 'inventory_parts.color_id' AS reference, 'colors.id' AS target,
         CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM colors x WHERE x.id = r.color_id)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT r.color_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM colors x WHERE x.id = r.color_id)) AS BIGINT) AS orphan_values,
         CAST(count(*) AS BIGINT) AS checked_rows
  FROM inventory_parts r WHERE r.color_id IS NOT NULL
UNION ALL
SELECT 'inventory_sets.inventory_id' AS reference, 'inventories.id' AS target,
         CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM inventories x WHERE x.id = r.inventory_id)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT r.inventory_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM inventories x WHERE x.id = r.inventory_id)) AS BIGINT) AS orphan_values,
         CAST(count(*) AS BIGINT) AS checked_rows
  FROM inventory_sets r WHERE r.inventory_id IS NOT NULL
UNION ALL
SELECT 'inventory_sets.set_num' AS reference, 'catalog_sets.set_num' AS target,
         CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM catalog_sets x WHERE x.set_num = r.set_num)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT r.set_num) FILTER (WHERE NOT EXISTS (SELECT 1 FROM catalog_sets x WHERE x.set_num = r.set_num)) AS BIGINT) AS orphan_values,
         CAST(count(*) AS BIGINT) AS checked_rows
  FROM inventory_sets r WHERE r.set_num IS NOT NULL
UNION ALL
SELECT 'part_relationships.child_part_num' AS reference, 'parts.part_num' AS target,
         CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM parts x WHERE x.part_num = r.child_part_num)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT r.child_part_num) FILTER (WHERE NOT EXISTS (SELECT 1 FROM parts x WHERE x.part_num = r.child_part_num)) AS BIGINT) AS orphan_values,
         CAST(count(*) AS BIGINT) AS checked_rows
  FROM part_relationships r WHERE r.child_part_num IS NOT NULL
UNION ALL
SELECT 'part_relationships.parent_part_num' AS reference, 'parts.part_num' AS target,
         CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM parts x WHERE x.part_num = r.parent_part_num)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT r.parent_part_num) FILTER (WHERE NOT EXISTS (SELECT 1 FROM parts x WHERE x.part_num = r.parent_part_num)) AS BIGINT) AS orphan_values,
         CAST(count(*) AS BIGINT) AS checked_rows
  FROM part_relationships r WHERE r.parent_part_num IS NOT NULL
UNION ALL
SELECT 'reviews.set_num' AS reference, 'catalog_sets.set_num' AS target,
         CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM catalog_sets x WHERE x.set_num = r.set_num)) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT r.set_num) FILTER (WHERE NOT EXISTS (SELECT 1 FROM catalog_sets x WHERE x.set_num = r.set_num)) AS BIGINT) AS orphan_values,
         CAST(count(*) AS BIGINT) AS checked_rows
  FROM reviews r WHERE r.set_num IS NOT NULL
