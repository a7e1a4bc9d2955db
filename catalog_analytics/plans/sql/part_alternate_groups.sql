WITH RECURSIVE links AS (
  SELECT child_part_num AS a, parent_part_num AS b FROM part_relationships WHERE rel_type IN ('A', 'M')
  UNION SELECT parent_part_num, child_part_num FROM part_relationships WHERE rel_type IN ('A', 'M')
), nodes AS (
  SELECT part_num AS node FROM parts WHERE part_num IS NOT NULL UNION SELECT a FROM links WHERE a IS NOT NULL
), reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, l.b FROM reach r JOIN links l ON l.a = r.other WHERE l.b IS NOT NULL
), g AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node)
SELECT node AS part_num, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
