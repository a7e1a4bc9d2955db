-- uses: stage_prices, dedupe_set_prices
WITH u AS (
  SELECT set_num, 'us' AS country, us_retail_price_eur AS price FROM dedupe_set_prices
  UNION ALL SELECT set_num, 'uk', uk_retail_price_eur FROM dedupe_set_prices
  UNION ALL SELECT set_num, 'ca', ca_retail_price_eur FROM dedupe_set_prices
  UNION ALL SELECT set_num, 'pl', pl_retail_price_eur FROM dedupe_set_prices
  UNION ALL SELECT set_num, 'de', de_retail_price_eur FROM dedupe_set_prices
)
SELECT set_num,
       first(country ORDER BY price ASC, country ASC) AS cheapest_country,
       min(price) AS cheapest_price_eur,
       first(country ORDER BY price DESC, country ASC) AS priciest_country,
       max(price) AS priciest_price_eur,
       CAST(count(*) AS INTEGER) AS countries_priced,
       CASE WHEN min(price) <> 0 THEN max(price) / min(price) END AS spread_ratio
FROM u WHERE price IS NOT NULL
GROUP BY set_num
