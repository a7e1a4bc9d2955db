-- uses: stage_prices
WITH oldest AS (
  SELECT * FROM stage_prices
  QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY
    last_updated_date NULLS FIRST, number_variant NULLS FIRST, price_date NULLS FIRST, brickset_set_id NULLS FIRST,
    us_retail_price_usd NULLS FIRST, uk_retail_price_gbp NULLS FIRST, ca_retail_price_cad NULLS FIRST,
    de_retail_price_eur NULLS FIRST, pl_retail_price_pln NULLS FIRST, set_name NULLS FIRST, release_year NULLS
    FIRST, theme_name NULLS FIRST, theme_group NULLS FIRST, sub_theme NULLS FIRST, category NULLS FIRST, rating
    NULLS FIRST, review_count NULLS FIRST, packaging_type NULLS FIRST, availability NULLS FIRST, instructions_count
    NULLS FIRST, tags NULLS FIRST, retail_price_check_pln_url NULLS FIRST, price_month_pln NULLS FIRST, set_status
    NULLS FIRST, retail_price_pln_history_url NULLS FIRST, n_pieces NULLS FIRST, n_minifigs NULLS FIRST,
    n_users_owned_by NULLS FIRST, n_users_wanted_by NULLS FIRST, min_recommended_age NULLS FIRST,
    max_recommended_age NULLS FIRST, is_released NULLS FIRST, us_date_first_available NULLS FIRST,
    us_date_last_available NULLS FIRST, uk_date_first_available NULLS FIRST, uk_date_last_available NULLS FIRST,
    ca_date_first_available NULLS FIRST, ca_date_last_available NULLS FIRST, de_date_first_available NULLS FIRST,
    de_date_last_available NULLS FIRST) = 1
), in_euros AS (
  SELECT *, round(us_retail_price_usd / 1.08 * 100) / 100 AS us_retail_price_eur,
         round(uk_retail_price_gbp / 0.85 * 100) / 100 AS uk_retail_price_eur,
         round(ca_retail_price_cad / 1.46 * 100) / 100 AS ca_retail_price_eur,
         round(pl_retail_price_pln / 4.30 * 100) / 100 AS pl_retail_price_eur
  FROM oldest
), offers AS (
  SELECT set_num, unnest([us_retail_price_eur, uk_retail_price_eur, ca_retail_price_eur, pl_retail_price_eur,
                          de_retail_price_eur]) AS price
  FROM in_euros
), ranges AS (
  -- A missing price counts as 0 for the highest and as 999999999 for the lowest.
  SELECT set_num, nullif(max(ifnull(price, 0)), 0) AS highest, nullif(min(ifnull(price, 999999999)), 999999999) AS lowest
  FROM offers
  GROUP BY set_num
)
SELECT in_euros.*, highest AS highest_international_retail_price_eur, lowest AS lowest_international_retail_price_eur
FROM in_euros JOIN ranges ON in_euros.set_num IS NOT DISTINCT FROM ranges.set_num
