WITH bodies AS (
  SELECT row_number() OVER () AS response, CAST(fetched_at AS DATE) AS day, CAST(body AS JSON) AS body FROM review_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), fields AS (
  SELECT response, day, regexp_replace(regexp_replace(f.fullkey, '\[[0-9]+\]', '[]', 'g'), '^\$\.', '') AS field_path,
         CASE f.type WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                     WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type
  FROM bodies, json_tree(body) f WHERE f.fullkey <> '$'
)
SELECT field_path, value_type, count(*) AS value_count, count(DISTINCT response) AS response_count,
       min(day) AS first_day, max(day) AS last_day
FROM fields GROUP BY field_path, value_type
