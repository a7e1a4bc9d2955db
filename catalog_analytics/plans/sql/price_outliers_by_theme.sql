-- uses: stage_prices, dedupe_set_prices
WITH pp AS (
  SELECT set_num, theme_name, lowest_international_retail_price_eur / n_pieces AS price_per_piece
  FROM dedupe_set_prices
  WHERE lowest_international_retail_price_eur IS NOT NULL AND n_pieces > 0
), st AS (
  SELECT theme_name, avg(price_per_piece) AS theme_mean, stddev_pop(price_per_piece) AS theme_stddev
  FROM pp GROUP BY theme_name
  HAVING count(*) >= 5 AND stddev_pop(price_per_piece) > 0
)
SELECT pp.set_num, pp.theme_name, pp.price_per_piece, st.theme_mean, st.theme_stddev,
       (pp.price_per_piece - st.theme_mean) / st.theme_stddev AS z_score
FROM pp JOIN st ON pp.theme_name IS NOT DISTINCT FROM st.theme_name
WHERE abs((pp.price_per_piece - st.theme_mean) / st.theme_stddev) > 3
