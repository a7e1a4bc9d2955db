-- uses: stage_prices, dedupe_set_prices
WITH pp AS (
  SELECT set_num, theme_name, lowest_international_retail_price_eur / n_pieces AS price_per_piece
  FROM dedupe_set_prices
  WHERE lowest_international_retail_price_eur IS NOT NULL AND n_pieces > 0
)
SELECT set_num, theme_name, price_per_piece,
       CAST(rank() OVER (PARTITION BY theme_name ORDER BY price_per_piece) AS INTEGER) AS rank_in_theme,
       count(*) OVER (PARTITION BY theme_name) AS sets_in_theme
FROM pp
