-- uses: stage_prices
SELECT * FROM (
  SELECT brickset_set_id, set_num, price_date, 'us' AS country, us_retail_price_usd AS local_price,
         round(us_retail_price_usd / 1.08 * 100) / 100 AS price_eur FROM stage_prices
  UNION ALL SELECT brickset_set_id, set_num, price_date, 'uk', uk_retail_price_gbp,
         round(uk_retail_price_gbp / 0.85 * 100) / 100 FROM stage_prices
  UNION ALL SELECT brickset_set_id, set_num, price_date, 'ca', ca_retail_price_cad,
         round(ca_retail_price_cad / 1.46 * 100) / 100 FROM stage_prices
  UNION ALL SELECT brickset_set_id, set_num, price_date, 'pl', pl_retail_price_pln,
         round(pl_retail_price_pln / 4.30 * 100) / 100 FROM stage_prices
  UNION ALL SELECT brickset_set_id, set_num, price_date, 'de', de_retail_price_eur, de_retail_price_eur FROM stage_prices
) WHERE local_price IS NOT NULL
