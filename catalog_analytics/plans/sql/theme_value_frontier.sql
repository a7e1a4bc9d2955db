-- uses: set_review_price_mart
WITH compared AS (
  SELECT theme_id, set_num, set_name, avg_rating, lowest_international_retail_price_eur
  FROM set_review_price_mart
  WHERE theme_id IS NOT NULL AND avg_rating IS NOT NULL AND lowest_international_retail_price_eur > 0
)
SELECT * FROM compared a
WHERE NOT EXISTS (
  SELECT 1 FROM compared b
  WHERE b.theme_id = a.theme_id AND b.avg_rating >= a.avg_rating
    AND b.lowest_international_retail_price_eur <= a.lowest_international_retail_price_eur
    AND (b.avg_rating > a.avg_rating
         OR b.lowest_international_retail_price_eur < a.lowest_international_retail_price_eur))
