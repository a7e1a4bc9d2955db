WITH o AS (
  SELECT r.key, r.attempt,
    CASE WHEN error_kind IS NOT NULL THEN 'failed'
         WHEN status = 429 THEN 'rate_limited'
         WHEN status = 200 AND json_valid(body) AND json_extract_string(body, '$.error') IS NOT DISTINCT FROM 'Set not found'
              THEN 'not_found'
         WHEN status = 200 THEN 'ok'
         ELSE 'failed' END AS outcome
  FROM review_responses r
), k AS (
  SELECT key, max(attempt) AS top, count(DISTINCT attempt) AS attempts_made,
         bool_or(outcome IN ('ok', 'not_found')) AS settled
  FROM o GROUP BY key
)
SELECT k.key, CAST(k.attempts_made AS INTEGER) AS attempts_made, CAST(k.top + 1 AS INTEGER) AS next_attempt
FROM k
WHERE NOT k.settled AND k.top < 4
  AND EXISTS (SELECT 1 FROM o WHERE o.key = k.key AND o.attempt = k.top AND o.outcome = 'rate_limited')
