-- uses: price_steps, booking_master, current_listings
SELECT *
FROM price_steps
SEMI JOIN booking_master USING (stock_id)
ANTI JOIN current_listings USING (stock_id)
