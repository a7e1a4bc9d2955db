WITH RECURSIVE walk(start_id, cur, depth, path) AS (
  SELECT id, id, 0, [id] FROM themes
  UNION ALL
  SELECT w.start_id, t.parent_id, w.depth + 1, list_append(w.path, t.parent_id)
  FROM walk w JOIN themes t ON t.id = w.cur
  WHERE t.parent_id IS NOT NULL
    AND t.parent_id IN (SELECT id FROM themes)
    AND NOT list_contains(w.path, t.parent_id)
)
SELECT start_id, cur, depth FROM walk
