-- uses: stage_prices, dedupe_set_prices
WITH u AS (
  SELECT set_num, 'us' AS country, us_date_first_available AS f, us_date_last_available AS l FROM dedupe_set_prices
  UNION ALL SELECT set_num, 'uk', uk_date_first_available, uk_date_last_available FROM dedupe_set_prices
  UNION ALL SELECT set_num, 'ca', ca_date_first_available, ca_date_last_available FROM dedupe_set_prices
  UNION ALL SELECT set_num, 'de', de_date_first_available, de_date_last_available FROM dedupe_set_prices
)
SELECT set_num, country, f AS first_available, l AS last_available,
       CAST(l - f AS INTEGER) AS days_available,
       (f IS NOT NULL AND l IS NULL) AS still_available
FROM u WHERE f IS NOT NULL OR l IS NOT NULL
