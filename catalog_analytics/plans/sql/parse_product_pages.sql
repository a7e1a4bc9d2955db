-- uses: parsed_pages
SELECT key, attempt, price, currency, rating, error_reason, complete FROM parsed_pages
