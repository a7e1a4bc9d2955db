-- uses: theme_walks
WITH own AS (SELECT theme_id, count(*) AS n FROM catalog_sets WHERE theme_id IS NOT NULL GROUP BY theme_id),
pairs AS (SELECT DISTINCT start_id AS node, cur AS anc FROM theme_walks)
SELECT t.id AS theme_id,
       coalesce((SELECT n FROM own WHERE own.theme_id = t.id), 0) AS own_sets,
       coalesce((SELECT sum(o.n) FROM pairs p JOIN own o ON o.theme_id = p.node WHERE p.anc = t.id), 0) AS subtree_sets,
       (SELECT count(*) FROM pairs p WHERE p.anc = t.id AND p.node <> t.id) AS descendant_themes
FROM themes t
