-- uses: stage_reviews, stage_prices, dedupe_set_prices, enrich_reviews, set_review_price_mart
SELECT theme_id, CAST(rn AS INTEGER) AS rank, set_num, avg_rating, review_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY theme_id ORDER BY avg_rating DESC, review_count DESC, set_num ASC) AS rn
  FROM set_review_price_mart
  WHERE theme_id IS NOT NULL AND avg_rating IS NOT NULL
)
WHERE rn <= 10
