-- uses: set_review_price_mart
SELECT * FROM set_review_price_mart
