-- uses: latest_set_inventories, current_lines
WITH RECURSIVE direct AS (
  SELECT set_num, sum(quantity) AS qty FROM current_lines WHERE NOT spare GROUP BY set_num
), edges AS (
  SELECT l.set_num AS parent, s.set_num AS child, s.quantity AS q
  FROM inventory_sets s JOIN latest_set_inventories l ON l.inventory_id = s.inventory_id
), walk(root, cur, mult, depth, path) AS (
  SELECT set_num, set_num, CAST(1 AS HUGEINT), 0, [set_num] FROM catalog_sets
  UNION ALL
  SELECT w.root, e.child, w.mult * e.q, w.depth + 1, list_append(w.path, e.child)
  FROM walk w JOIN edges e ON e.parent = w.cur
  WHERE NOT list_contains(w.path, e.child)
), looped AS (
  SELECT DISTINCT w.root FROM walk w JOIN edges e ON e.parent = w.cur WHERE list_contains(w.path, e.child)
), totals AS (
  SELECT w.root, CAST(sum(w.mult * coalesce(d.qty, 0)) AS BIGINT) AS nested, max(w.depth) AS depth
  FROM walk w LEFT JOIN direct d ON d.set_num = w.cur GROUP BY w.root
)
SELECT c.set_num, CAST(coalesce(d.qty, 0) AS BIGINT) AS direct_parts,
       CASE WHEN c.set_num IN (SELECT root FROM looped) THEN NULL ELSE t.nested END AS nested_parts,
       CAST(CASE WHEN c.set_num IN (SELECT root FROM looped) THEN NULL ELSE t.depth END AS INTEGER) AS nesting_depth
FROM catalog_sets c LEFT JOIN direct d ON d.set_num = c.set_num LEFT JOIN totals t ON t.root = c.set_num
