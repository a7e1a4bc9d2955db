-- uses: stage_reviews, stage_prices
WITH r AS (
  SELECT split_part(set_num, '-', 1) AS number, CAST(date_trunc('month', fetched_at) AS DATE) AS month, rating_converted AS rating
  FROM stage_reviews WHERE fetched_at IS NOT NULL
), p AS (
  SELECT set_num AS number, price_date AS month, max(de_retail_price_eur) AS price FROM stage_prices WHERE price_date IS NOT NULL GROUP BY ALL
), months AS (SELECT number, month FROM r UNION SELECT number, month FROM p),
rated AS (
  SELECT m.number, m.month, count(r.month) AS review_count, round(avg(r.rating) * 100) / 100 AS avg_rating
  FROM months m LEFT JOIN r ON r.number = m.number AND r.month <= m.month GROUP BY m.number, m.month
)
SELECT d.number, d.month, d.review_count, d.avg_rating, arg_max(p.price, p.month) AS de_retail_price_eur
FROM rated d LEFT JOIN p ON p.number = d.number AND p.month <= d.month AND p.price IS NOT NULL
GROUP BY d.number, d.month, d.review_count, d.avg_rating
