WITH ok AS (
  SELECT key, attempt, fetched_at,
    from_json(body, '{"reviews":[{"review_url":"VARCHAR","snippet":"VARCHAR","review_amount":"VARCHAR","rating_original":"VARCHAR","rating_converted":"VARCHAR","author_name":"VARCHAR"}]}').reviews AS reviews
  FROM (
    SELECT *,
      CASE WHEN error_kind IS NOT NULL THEN 'failed'
           WHEN status = 429 THEN 'rate_limited'
           WHEN status = 200 AND json_valid(body) AND json_extract_string(body, '$.error') IS NOT DISTINCT FROM 'Set not found'
                THEN 'not_found'
           WHEN status = 200 THEN 'ok'
           ELSE 'failed' END AS outcome
    FROM review_responses
  )
  WHERE outcome = 'ok' AND json_valid(body)
), e AS (
  SELECT key, attempt, fetched_at, unnest(generate_series(1, len(reviews))) AS i, reviews
  FROM ok WHERE reviews IS NOT NULL AND len(reviews) > 0
)
SELECT key, attempt, fetched_at, CAST(i - 1 AS INTEGER) AS element_index,
       reviews[i].review_url AS review_url, reviews[i].snippet AS snippet,
       reviews[i].review_amount AS review_amount, reviews[i].rating_original AS rating_original,
       reviews[i].rating_converted AS rating_converted, reviews[i].author_name AS author_name
FROM e
