-- uses: stage_reviews
SELECT host, count(*) AS review_rows, count(rating_converted) AS rated_rows,
       count(DISTINCT set_num) AS reviewed_sets, avg(rating_converted) AS avg_rating
FROM (
  SELECT *, CASE WHEN contains(review_url, '://') THEN lower(regexp_extract(review_url, '://([^/?#:]*)', 1)) END AS host
  FROM stage_reviews
)
GROUP BY host
