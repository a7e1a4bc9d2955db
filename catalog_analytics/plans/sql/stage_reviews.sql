SELECT
  set_num, review_url, snippet,
  CASE WHEN regexp_full_match(review_amount, '[+-]?[0-9]+') THEN TRY_CAST(review_amount AS BIGINT) END AS review_amount,
  rating_original,
  CASE WHEN regexp_full_match(rating_converted, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(rating_converted AS DOUBLE) END AS rating_converted,
  author_name,
  CASE WHEN regexp_full_match(fetched_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
       THEN timezone('UTC', TRY_CAST(fetched_at AS TIMESTAMP)) END AS fetched_at
FROM reviews
