-- uses: stage_reviews
SELECT r.set_num, r.review_url, r.snippet, r.review_amount, r.rating_original, r.rating_converted,
       r.author_name, s.name AS set_name, s.year AS release_year, s.theme_id, s.num_parts, s.img_url,
       t.name AS theme_name, t.parent_id, p.name AS parent_theme_name
FROM stage_reviews r
LEFT JOIN catalog_sets s ON r.set_num = s.set_num
LEFT JOIN themes t ON s.theme_id = t.id
LEFT JOIN themes p ON t.parent_id = p.id
