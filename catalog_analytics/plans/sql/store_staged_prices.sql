-- uses: stage_prices
SELECT CAST(date_trunc('month', last_updated_date) AS DATE) AS price_month, count(*) AS row_count
FROM stage_prices GROUP BY 1
