-- uses: stage_reviews, theme_walks, theme_ancestry
SELECT a.root_theme_id, rt.name AS root_theme_name, count(*) AS review_rows, count(r.rating_converted) AS rated_rows,
       count(DISTINCT r.set_num) AS reviewed_sets, avg(r.rating_converted) AS avg_rating
FROM stage_reviews r
LEFT JOIN catalog_sets s ON s.set_num = r.set_num
LEFT JOIN (SELECT theme_id, root_theme_id FROM theme_ancestry WHERE status <> 'cycle') a ON a.theme_id = s.theme_id
LEFT JOIN themes rt ON rt.id = a.root_theme_id
GROUP BY a.root_theme_id, rt.name
