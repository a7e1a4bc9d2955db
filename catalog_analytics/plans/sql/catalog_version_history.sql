WITH loads AS (
  SELECT (SELECT min(inserted_at) FROM catalog_sets) AS first, (SELECT min(inserted_at) FROM catalog_sets_next) AS second
), versions AS (
  SELECT set_num, name, year, theme_id, num_parts, img_url, min(export) AS since, max(export) AS until FROM (
    SELECT 1 AS export, * FROM catalog_sets UNION ALL SELECT 2, * FROM catalog_sets_next
  ) GROUP BY ALL
)
SELECT set_num, name, year, theme_id, num_parts, img_url, CASE since WHEN 1 THEN first ELSE second END AS valid_from,
       CASE until WHEN 1 THEN second END AS valid_to
FROM versions, loads
