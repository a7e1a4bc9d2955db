-- uses: theme_walks
WITH last AS (
  SELECT start_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM theme_walks GROUP BY start_id
)
SELECT l.start_id AS theme_id,
       CASE WHEN status = 'cycle' THEN NULL ELSE l.cur END AS root_theme_id,
       CAST(CASE WHEN status = 'cycle' THEN NULL ELSE l.depth END AS INTEGER) AS depth,
       status
FROM (
  SELECT l.*, CASE WHEN t.parent_id IS NULL THEN 'ok'
                   WHEN t.parent_id NOT IN (SELECT id FROM themes) THEN 'dangling'
                   ELSE 'cycle' END AS status
  FROM last l JOIN themes t ON t.id = l.cur
) l
