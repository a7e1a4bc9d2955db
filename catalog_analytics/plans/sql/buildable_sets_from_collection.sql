-- uses: latest_set_inventories, current_lines, part_alternate_groups
WITH lots AS (
  SELECT l.set_num, l.spare, l.quantity, l.color_id, coalesce(g.group_id, l.part_num) AS lot
  FROM current_lines l LEFT JOIN part_alternate_groups g USING (part_num)
), owned AS (SELECT set_num FROM catalog_sets WHERE year = 2023),
supply AS (SELECT lot, color_id, sum(quantity) AS have FROM lots WHERE set_num IN (FROM owned) GROUP BY ALL),
need AS (
  SELECT set_num, lot, color_id, sum(quantity) AS need FROM lots
  WHERE NOT spare AND set_num IN (SELECT set_num FROM catalog_sets) AND set_num NOT IN (FROM owned) GROUP BY ALL
)
SELECT set_num, CAST(sum(need) AS BIGINT) AS needed_pieces,
       CAST(sum(least(need, coalesce(have, 0))) AS BIGINT) AS available_pieces,
       CAST(count(*) FILTER (WHERE coalesce(have, 0) < need) AS INTEGER) AS missing_lots,
       sum(least(need, coalesce(have, 0))) / sum(need) AS coverage
FROM need LEFT JOIN supply USING (lot, color_id) GROUP BY set_num HAVING sum(need) > 0
