-- uses: theme_walks
SELECT id AS theme_id, parent_id, problem FROM (
  SELECT t.id, t.parent_id,
    CASE WHEN t.parent_id = t.id THEN 'self_parent'
         WHEN EXISTS (SELECT 1 FROM theme_walks w WHERE w.start_id = t.parent_id AND w.cur = t.id) THEN 'cycle'
         WHEN t.parent_id IS NOT NULL AND t.parent_id NOT IN (SELECT id FROM themes) THEN 'dangling_parent'
    END AS problem
  FROM themes t
) WHERE problem IS NOT NULL
