WITH RECURSIVE parent AS (
  SELECT child_part_num AS node, min(parent_part_num) AS up FROM part_relationships WHERE rel_type = 'P' GROUP BY 1
), walk(start_node, cur, hops, path) AS (
  SELECT node, node, 0, [node] FROM parent
  UNION ALL
  SELECT w.start_node, p.up, w.hops + 1, list_append(w.path, p.up)
  FROM walk w JOIN parent p ON p.node = w.cur
  WHERE NOT list_contains(w.path, p.up)
), last AS (SELECT start_node, arg_max(cur, hops) AS cur, max(hops) AS hops FROM walk GROUP BY start_node)
SELECT l.start_node AS part_num,
       CASE WHEN p.node IS NULL THEN l.cur END AS root_part_num,
       CAST(CASE WHEN p.node IS NULL THEN l.hops END AS INTEGER) AS hops
FROM last l LEFT JOIN parent p ON p.node = l.cur
