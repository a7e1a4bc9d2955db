-- uses: stage_prices
WITH long AS (
  SELECT brickset_set_id, price_date, 'us' AS country, us_retail_price_usd AS price FROM stage_prices
  UNION ALL SELECT brickset_set_id, price_date, 'uk', uk_retail_price_gbp FROM stage_prices
  UNION ALL SELECT brickset_set_id, price_date, 'ca', ca_retail_price_cad FROM stage_prices
  UNION ALL SELECT brickset_set_id, price_date, 'pl', pl_retail_price_pln FROM stage_prices
  UNION ALL SELECT brickset_set_id, price_date, 'de', de_retail_price_eur FROM stage_prices
), monthly AS (
  SELECT brickset_set_id, country, price_date, max(price) AS price FROM long WHERE price_date IS NOT NULL GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY brickset_set_id, country ORDER BY price_date)
          - row_number() OVER (PARTITION BY brickset_set_id, country, price ORDER BY price_date) AS run
  FROM monthly
), periods AS (
  SELECT brickset_set_id, country, price, min(price_date) AS valid_from, count(*) AS months
  FROM numbered GROUP BY brickset_set_id, country, price, run
)
SELECT brickset_set_id, country, price, valid_from,
       lead(valid_from) OVER (PARTITION BY brickset_set_id, country ORDER BY valid_from) AS valid_to,
       CAST(months AS INTEGER) AS months
FROM periods
