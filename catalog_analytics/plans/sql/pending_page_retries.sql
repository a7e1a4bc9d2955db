-- uses: parsed_pages
WITH p AS (
  SELECT key, attempt, complete,
         coalesce(error_reason, CASE WHEN status = 200 THEN 'Incomplete' END, 'Unknown error') AS reason
  FROM parsed_pages
), k AS (
  SELECT key, max(attempt) AS top, count(DISTINCT attempt) AS attempts_made, bool_or(complete) AS done
  FROM p GROUP BY key
)
SELECT k.key, CAST(k.attempts_made AS INTEGER) AS attempts_made, CAST(k.top + 1 AS INTEGER) AS next_attempt,
       (SELECT min(reason) FROM p WHERE p.key = k.key AND p.attempt = k.top) AS last_reason
FROM k WHERE NOT k.done AND k.top < 4
