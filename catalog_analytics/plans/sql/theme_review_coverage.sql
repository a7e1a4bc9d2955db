WITH per_set AS (SELECT set_num, count(*) AS entries FROM reviews GROUP BY set_num)
SELECT s.theme_id, count(*) AS catalog_sets, count(p.entries) AS reviewed_sets,
       CAST(coalesce(sum(p.entries), 0) AS BIGINT) AS review_rows, count(p.entries) / count(*) AS coverage
FROM catalog_sets s LEFT JOIN per_set p ON p.set_num = s.set_num
GROUP BY s.theme_id
