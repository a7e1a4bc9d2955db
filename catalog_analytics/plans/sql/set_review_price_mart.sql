-- uses: stage_reviews, stage_sets, stage_themes, dedupe_set_prices
WITH ratings AS (
  SELECT set_num, count(*) AS n, avg(rating_converted) AS mean, min(rating_converted) AS low,
         max(rating_converted) AS high, quantile_disc(rating_converted, 0.5) AS middle
  FROM stage_reviews
  GROUP BY set_num
)
SELECT ratings.set_num, regexp_extract(ratings.set_num, '^[^-]*') AS clean_set_num, sets.set_name, sets.release_year,
       sets.theme_id, own.theme_name, own.parent_id, above.theme_name AS parent_theme_name, sets.num_parts,
       n AS review_count, round(mean * 100) / 100 AS avg_rating, low AS min_rating, high AS max_rating,
       middle AS median_rating, euro.us_retail_price_eur, euro.uk_retail_price_eur, euro.ca_retail_price_eur,
       euro.pl_retail_price_eur, euro.de_retail_price_eur, euro.lowest_international_retail_price_eur,
       euro.highest_international_retail_price_eur
FROM ratings
LEFT JOIN stage_sets sets USING (set_num)
LEFT JOIN stage_themes own ON own.theme_id = sets.theme_id
LEFT JOIN stage_themes above ON above.theme_id = own.parent_id
LEFT JOIN dedupe_set_prices euro ON euro.set_num = regexp_extract(ratings.set_num, '^[^-]*')
