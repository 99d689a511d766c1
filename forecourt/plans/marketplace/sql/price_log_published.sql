-- uses: price_steps, current_listings
SELECT * FROM price_steps SEMI JOIN current_listings USING (stock_id)
