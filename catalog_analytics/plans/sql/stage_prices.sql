SELECT
  setid AS brickset_set_id, number AS set_num, numbervariant AS number_variant, name AS set_name,
  year AS release_year, theme AS theme_name, themegroup AS theme_group, subtheme AS sub_theme,
  category, rating, reviewcount AS review_count, packagingtype AS packaging_type, availability,
  instructionscount AS instructions_count, tags, urlretailpricecheckpln AS retail_price_check_pln_url,
  us_retailprice AS us_retail_price_usd, uk_retailprice AS uk_retail_price_gbp,
  ca_retailprice AS ca_retail_price_cad, de_retailprice AS de_retail_price_eur,
  pl_retailprice AS pl_retail_price_pln, pricemonthpln AS price_month_pln, status AS set_status,
  urlretailpricehistorypln AS retail_price_pln_history_url,
  TRY_CAST(round(pieces) AS BIGINT) AS n_pieces,
  TRY_CAST(round(minifigs) AS BIGINT) AS n_minifigs,
  TRY_CAST(round(ownedby) AS BIGINT) AS n_users_owned_by,
  TRY_CAST(round(wantedby) AS BIGINT) AS n_users_wanted_by,
  TRY_CAST(round(minage) AS BIGINT) AS min_recommended_age,
  TRY_CAST(round(maxage) AS BIGINT) AS max_recommended_age,
  released <> 0 AS is_released,
  CAST(timezone('UTC', TRY_CAST(lastupdated AS TIMESTAMPTZ)) AS DATE) AS last_updated_date,
  CAST(timezone('UTC', TRY_CAST(us_datefirstavailable AS TIMESTAMPTZ)) AS DATE) AS us_date_first_available,
  CAST(timezone('UTC', TRY_CAST(us_datelastavailable AS TIMESTAMPTZ)) AS DATE) AS us_date_last_available,
  CAST(timezone('UTC', TRY_CAST(uk_datefirstavailable AS TIMESTAMPTZ)) AS DATE) AS uk_date_first_available,
  CAST(timezone('UTC', TRY_CAST(uk_datelastavailable AS TIMESTAMPTZ)) AS DATE) AS uk_date_last_available,
  CAST(timezone('UTC', TRY_CAST(ca_datefirstavailable AS TIMESTAMPTZ)) AS DATE) AS ca_date_first_available,
  CAST(timezone('UTC', TRY_CAST(ca_datelastavailable AS TIMESTAMPTZ)) AS DATE) AS ca_date_last_available,
  CAST(timezone('UTC', TRY_CAST(de_datefirstavailable AS TIMESTAMPTZ)) AS DATE) AS de_date_first_available,
  CAST(timezone('UTC', TRY_CAST(de_datelastavailable AS TIMESTAMPTZ)) AS DATE) AS de_date_last_available,
  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}')
       THEN TRY_CAST(make_date(CAST(split_part(date, '-', 1) AS INTEGER), CAST(split_part(date, '-', 2) AS INTEGER), 1) AS DATE)
  END AS price_date
FROM price_records
