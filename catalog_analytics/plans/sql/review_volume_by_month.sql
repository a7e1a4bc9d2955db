-- uses: stage_reviews
SELECT set_num, CAST(date_trunc('month', timezone('UTC', fetched_at)) AS DATE) AS fetch_month,
       count(*) AS review_rows, count(rating_converted) AS rated_rows, avg(rating_converted) AS avg_rating
FROM stage_reviews GROUP BY ALL
