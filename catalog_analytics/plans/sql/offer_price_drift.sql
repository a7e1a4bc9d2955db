-- uses: parsed_pages, stage_prices, dedupe_set_prices
WITH wanted AS (
  SELECT set_num AS original_set_num, split_part(set_num, '-', 1) AS key FROM catalog_sets WHERE year IS NOT NULL
), best AS (
  SELECT * FROM parsed_pages WHERE complete AND attempt BETWEEN 1 AND 4
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY attempt, fetched_at, price, currency, rating) = 1
), offers AS (
  SELECT w.original_set_num, b.key AS set_num, b.currency,
    CASE WHEN regexp_full_match(b.price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN round(TRY_CAST(b.price AS DOUBLE) / CASE b.currency WHEN 'USD' THEN 1.08 WHEN 'GBP' THEN 0.85
              WHEN 'CAD' THEN 1.46 WHEN 'PLN' THEN 4.30 WHEN 'EUR' THEN 1.0 END * 100) / 100 END AS offer_price_eur
  FROM wanted w JOIN best b ON b.key = w.key
)
SELECT o.original_set_num, o.set_num, o.currency, o.offer_price_eur,
  CASE o.currency WHEN 'USD' THEN p.us_retail_price_eur WHEN 'GBP' THEN p.uk_retail_price_eur
       WHEN 'CAD' THEN p.ca_retail_price_eur WHEN 'PLN' THEN p.pl_retail_price_eur
       WHEN 'EUR' THEN p.de_retail_price_eur END AS list_price_eur,
  o.offer_price_eur / nullif(CASE o.currency WHEN 'USD' THEN p.us_retail_price_eur WHEN 'GBP' THEN p.uk_retail_price_eur
       WHEN 'CAD' THEN p.ca_retail_price_eur WHEN 'PLN' THEN p.pl_retail_price_eur
       WHEN 'EUR' THEN p.de_retail_price_eur END, 0) - 1 AS drift_ratio
FROM offers o LEFT JOIN dedupe_set_prices p ON p.set_num = o.set_num
