-- uses: parsed_pages
WITH wanted AS (
  SELECT set_num AS original_set_num, split_part(set_num, '-', 1) AS key FROM catalog_sets WHERE year IN (2023)
), best AS (
  SELECT * FROM parsed_pages WHERE complete AND attempt BETWEEN 1 AND 4
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY attempt, fetched_at, price, currency, rating) = 1
)
SELECT w.original_set_num, b.key AS set_num, b.rating, b.price, b.currency,
       strftime(timezone('UTC', b.fetched_at), '%Y-%m-%d %H:%M:%S') AS fetched_at,
       CAST(NULL AS VARCHAR) AS error_reason
FROM wanted w JOIN best b ON b.key = w.key
