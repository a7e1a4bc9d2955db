WITH obs AS (
  SELECT CASE WHEN contains(review_url, '://') THEN lower(regexp_extract(review_url, '://([^/?#:]*)', 1)) END AS host,
         TRY_CAST(rating_original AS DOUBLE) AS x, TRY_CAST(rating_converted AS DOUBLE) AS y
  FROM reviews
  WHERE regexp_full_match(rating_original, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(rating_converted, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT host, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN min(y) = max(y) THEN NULL ELSE regr_r2(y, x) END AS r2
FROM obs GROUP BY host HAVING count(*) >= 2 AND min(x) < max(x)
