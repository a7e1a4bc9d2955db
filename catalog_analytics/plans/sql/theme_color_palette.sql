-- uses: latest_set_inventories, current_lines, theme_walks, theme_ancestry
WITH per AS (
  SELECT a.root_theme_id, l.color_id, CAST(sum(l.quantity) AS BIGINT) AS total_quantity
  FROM current_lines l JOIN catalog_sets s ON s.set_num = l.set_num
  JOIN theme_ancestry a ON a.theme_id = s.theme_id AND a.status <> 'cycle'
  WHERE NOT l.spare
  GROUP BY ALL
)
SELECT root_theme_id, CAST(rn AS INTEGER) AS rank, color_id, total_quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY root_theme_id ORDER BY total_quantity DESC, color_id ASC) AS rn FROM per
) WHERE rn <= 5
