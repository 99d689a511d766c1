-- uses: booking_master, listing_offers
SELECT b.reservation_id, b.stock_id,
       count(o.price) AS offer_count,
       first(o.price ORDER BY o.updated_at, o.listing_id, o.offer_no) AS first_price,
       last(o.price ORDER BY o.updated_at, o.listing_id, o.offer_no) AS list_price,
       max(o.updated_at) AS priced_at,
       100 * (list_price - first_price)::DOUBLE / nullif(first_price, 0) AS change_pct
FROM booking_master b
JOIN reservations r USING (reservation_id)
LEFT JOIN listing_offers o
       ON o.stock_id = b.stock_id AND o.price IS NOT NULL AND o.updated_at <= r.created_at
GROUP BY 1, 2
