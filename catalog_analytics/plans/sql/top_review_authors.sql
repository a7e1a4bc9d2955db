-- uses: stage_reviews
SELECT CAST(row_number() OVER (ORDER BY review_rows DESC, author ASC) AS INTEGER) AS rank, *
FROM (
  SELECT author, count(*) AS review_rows, count(DISTINCT set_num) AS reviewed_sets, avg(rating_converted) AS avg_rating
  FROM (SELECT *, regexp_replace(author_name, '^\s+|\s+$', '', 'g') AS author FROM stage_reviews)
  WHERE author IS NOT NULL AND author <> '' AND author <> 'None'
  GROUP BY author
  ORDER BY review_rows DESC, author ASC
  LIMIT 20
)
