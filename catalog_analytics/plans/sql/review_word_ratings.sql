-- uses: stage_reviews
WITH rated AS (
  SELECT row_number() OVER () AS review, lower(snippet) AS snippet, rating_converted AS rating FROM stage_reviews
  WHERE snippet <> 'None' AND rating_converted IS NOT NULL
), words AS (
  SELECT DISTINCT review, rating, unnest(regexp_extract_all(snippet, '[\p{L}\p{M}]+')) AS word FROM rated
), per_word AS (
  SELECT word, count(*) AS review_rows, avg(rating) AS avg_rating,
         ((SELECT sum(rating) FROM rated) - sum(rating)) / nullif((SELECT count(*) FROM rated) - count(*), 0) AS avg_rating_without
  FROM words GROUP BY word
)
SELECT *, avg_rating - avg_rating_without AS difference FROM per_word
