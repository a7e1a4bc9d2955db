-- uses: latest_set_inventories, current_lines
WITH per AS (
  SELECT s.year AS release_year, l.color_id, CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
         count(DISTINCT l.set_num) AS set_count
  FROM current_lines l JOIN catalog_sets s ON s.set_num = l.set_num
  WHERE NOT l.spare AND s.year IS NOT NULL
  GROUP BY ALL
)
SELECT per.release_year, per.color_id, c.name AS color_name, per.total_quantity, per.set_count,
       CASE WHEN sum(per.total_quantity) OVER (PARTITION BY per.release_year) <> 0
            THEN per.total_quantity / sum(per.total_quantity) OVER (PARTITION BY per.release_year) END AS share_of_year
FROM per LEFT JOIN colors c ON c.id = per.color_id
