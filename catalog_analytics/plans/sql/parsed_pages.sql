WITH p AS (
  SELECT *, CASE WHEN status = 200 THEN regexp_replace(body, '(?is)(<script\b[^>]*>.*?</script\s*>)|<!--.*?(-->|$)', '\1', 'g') END AS page
  FROM page_responses
), tags AS (
  SELECT *,
    list_filter(regexp_extract_all(page, '(?is)<meta\b[^>]*>', 0),
                lambda t: regexp_matches(t, '(?is)\sproperty\s*=\s*("product:price:amount"|''product:price:amount'')'))[1] AS amount_tag,
    list_filter(regexp_extract_all(page, '(?is)<meta\b[^>]*>', 0),
                lambda t: regexp_matches(t, '(?is)\sproperty\s*=\s*("product:price:currency"|''product:price:currency'')'))[1] AS currency_tag,
    list_filter(regexp_extract_all(page, '(?is)<script\b[^>]*>(.*?)</script\s*>', 1),
                lambda s: contains(s, 'rating'))[1] AS rating_script
  FROM p
), v AS (
  SELECT *,
    nullif(regexp_extract(amount_tag, '(?is)\scontent\s*=\s*("[^"]*"|''[^'']*'')', 1), '') AS amount_q,
    nullif(regexp_extract(currency_tag, '(?is)\scontent\s*=\s*("[^"]*"|''[^'']*'')', 1), '') AS currency_q,
    CASE WHEN contains(rating_script, '"rating":')
         THEN trim(regexp_extract(rating_script, '"rating":([^,}]*)', 1)) END AS rating_raw
  FROM tags
)
SELECT key, attempt, status, error_kind, fetched_at,
  substr(amount_q, 2, length(amount_q) - 2) AS price,
  substr(currency_q, 2, length(currency_q) - 2) AS currency,
  CASE WHEN rating_raw <> 'null' THEN rating_raw END AS rating,
  CASE WHEN error_kind = 'timeout' THEN 'Page took too long to load'
       WHEN error_kind IS NOT NULL THEN 'Client error'
       WHEN status = 200 THEN NULL
       WHEN status = 404 THEN 'Page not found'
       ELSE 'Unknown error' END AS error_reason,
  (amount_q IS NOT NULL AND currency_q IS NOT NULL AND rating_raw IS NOT NULL AND rating_raw <> 'null') AS complete
FROM v
