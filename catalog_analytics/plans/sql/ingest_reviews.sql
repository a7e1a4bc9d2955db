WITH ok AS (
  SELECT r.* FROM review_responses r
  WHERE r.key IN (SELECT set_num FROM catalog_sets WHERE year BETWEEN 1949 AND 2024)
    AND r.attempt BETWEEN 1 AND 4 AND r.error_kind IS NULL AND r.status = 200
    AND (CASE WHEN json_valid(r.body) THEN json_extract_string(r.body, '$.error') IS DISTINCT FROM 'Set not found' ELSE true END)
), best AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY key ORDER BY attempt, fetched_at, body) = 1
), docs AS (
  SELECT key, fetched_at,
    CASE WHEN json_valid(body) THEN from_json(body, '{"reviews":[{"review_url":"VARCHAR","snippet":"VARCHAR","review_amount":"VARCHAR","rating_original":"VARCHAR","rating_converted":"VARCHAR","author_name":"VARCHAR"}]}').reviews END AS reviews
  FROM best
), e AS (
  SELECT key, fetched_at, unnest(reviews) AS x FROM docs WHERE reviews IS NOT NULL
)
SELECT key AS set_num, x.review_url, x.snippet, x.review_amount, x.rating_original, x.rating_converted,
       x.author_name, strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S.%f') AS fetched_at
FROM e
