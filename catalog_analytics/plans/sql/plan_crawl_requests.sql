-- uses: pending_review_retries, pending_page_retries
SELECT 'review' AS service, set_num, set_num AS request_key, CAST(ifnull(next_attempt, 1) AS INT) AS attempt,
       'https://reviews.example.test/api/sets/' || set_num AS url
FROM catalog_sets LEFT JOIN pending_review_retries ON key = set_num
WHERE year BETWEEN 1949 AND 2024
  AND (next_attempt IS NOT NULL OR NOT EXISTS (SELECT 1 FROM review_responses r WHERE r.key = set_num))
UNION ALL
SELECT 'page', set_num, base, CAST(ifnull(next_attempt, 1) AS INT), 'https://shop.example.test/en-us/product/' || base
FROM (SELECT set_num, regexp_extract(set_num, '^[^-]*') AS base FROM catalog_sets WHERE year = 2023)
LEFT JOIN pending_page_retries ON key = base
WHERE next_attempt IS NOT NULL OR NOT EXISTS (SELECT 1 FROM page_responses p WHERE p.key = base)
