-- uses: stage_prices
SELECT set_num, brickset_set_id, last_updated_date, price_date,
  round(us_retail_price_usd / 1.08 * 100) / 100 AS us_retail_price_eur,
  round(uk_retail_price_gbp / 0.85 * 100) / 100 AS uk_retail_price_eur,
  round(ca_retail_price_cad / 1.46 * 100) / 100 AS ca_retail_price_eur,
  round(pl_retail_price_pln / 4.30 * 100) / 100 AS pl_retail_price_eur,
  de_retail_price_eur
FROM stage_prices
QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY last_updated_date DESC NULLS LAST,
        price_date DESC NULLS LAST, number_variant ASC NULLS FIRST, brickset_set_id ASC NULLS FIRST,
          us_retail_price_usd ASC NULLS FIRST, uk_retail_price_gbp ASC NULLS FIRST, ca_retail_price_cad ASC NULLS FIRST,
          de_retail_price_eur ASC NULLS FIRST, pl_retail_price_pln ASC NULLS FIRST,
          -- remaining ties: every other column in staged order, as the Spark plan does
          brickset_set_id ASC NULLS FIRST,
          number_variant ASC NULLS FIRST,
          set_name ASC NULLS FIRST,
          release_year ASC NULLS FIRST,
          theme_name ASC NULLS FIRST,
          theme_group ASC NULLS FIRST,
          sub_theme ASC NULLS FIRST,
          category ASC NULLS FIRST,
          rating ASC NULLS FIRST,
          review_count ASC NULLS FIRST,
          packaging_type ASC NULLS FIRST,
          availability ASC NULLS FIRST,
          instructions_count ASC NULLS FIRST,
          tags ASC NULLS FIRST,
          retail_price_check_pln_url ASC NULLS FIRST,
          us_retail_price_usd ASC NULLS FIRST,
          uk_retail_price_gbp ASC NULLS FIRST,
          ca_retail_price_cad ASC NULLS FIRST,
          de_retail_price_eur ASC NULLS FIRST,
          pl_retail_price_pln ASC NULLS FIRST,
          price_month_pln ASC NULLS FIRST,
          set_status ASC NULLS FIRST,
          retail_price_pln_history_url ASC NULLS FIRST,
          n_pieces ASC NULLS FIRST,
          n_minifigs ASC NULLS FIRST,
          n_users_owned_by ASC NULLS FIRST,
          n_users_wanted_by ASC NULLS FIRST,
          min_recommended_age ASC NULLS FIRST,
          max_recommended_age ASC NULLS FIRST,
          is_released ASC NULLS FIRST,
          last_updated_date ASC NULLS FIRST,
          us_date_first_available ASC NULLS FIRST,
          us_date_last_available ASC NULLS FIRST,
          uk_date_first_available ASC NULLS FIRST,
          uk_date_last_available ASC NULLS FIRST,
          ca_date_first_available ASC NULLS FIRST,
          ca_date_last_available ASC NULLS FIRST,
          de_date_first_available ASC NULLS FIRST,
          de_date_last_available ASC NULLS FIRST,
          price_date ASC NULLS FIRST) = 1
