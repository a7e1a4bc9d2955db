SELECT set_num, review_url, snippet, review_amount, rating_original, rating_converted, author_name,
       fetched_at, count(*) AS copies
FROM reviews
GROUP BY ALL
