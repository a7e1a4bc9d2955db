-- uses: theme_walks, theme_ancestry
WITH c AS (
  SELECT a.root_theme_id, s.year, count(*) AS sets_released
  FROM catalog_sets s
  LEFT JOIN (SELECT theme_id, root_theme_id FROM theme_ancestry WHERE status <> 'cycle') a ON a.theme_id = s.theme_id
  WHERE s.year IS NOT NULL
  GROUP BY ALL
)
SELECT c.root_theme_id, c.year, c.sets_released, coalesce(p.sets_released, 0) AS previous_year_sets,
       c.sets_released - coalesce(p.sets_released, 0) AS change
FROM c LEFT JOIN c p ON p.root_theme_id IS NOT DISTINCT FROM c.root_theme_id AND p.year = c.year - 1
