-- uses: stage_prices
WITH m AS (
  SELECT brickset_set_id, price_date, max(de_retail_price_eur) AS de_price
  FROM stage_prices
  WHERE price_date IS NOT NULL AND brickset_set_id IS NOT NULL
  GROUP BY ALL
)
SELECT brickset_set_id, price_date, de_price,
       lag(price_date) OVER w AS previous_price_date,
       lag(de_price) OVER w AS previous_de_price,
       de_price - lag(de_price) OVER w AS change
FROM m
WINDOW w AS (PARTITION BY brickset_set_id ORDER BY price_date)
