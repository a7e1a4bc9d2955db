-- uses: parsed_pages
WITH rv AS (
  SELECT 'review' AS source, fetched_at, status, error_kind,
    CASE WHEN error_kind IS NOT NULL OR status IS DISTINCT FROM 200 THEN false
         WHEN json_valid(body) THEN json_extract_string(body, '$.error') IS DISTINCT FROM 'Set not found'
         ELSE true END AS success
  FROM review_responses
), pg AS (
  SELECT 'page' AS source, fetched_at, status, error_kind, complete AS success FROM parsed_pages
), b AS (SELECT * FROM rv UNION ALL SELECT * FROM pg)
SELECT source, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE success) AS successes,
       count(*) FILTER (WHERE status = 429) AS rate_limited,
       count(*) FILTER (WHERE error_kind = 'timeout') AS timeouts,
       count(*) FILTER (WHERE success) / count(*) AS success_rate
FROM b GROUP BY ALL
