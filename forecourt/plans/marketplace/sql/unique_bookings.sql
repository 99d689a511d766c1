-- uses: booking_master, booking_categories, booking_dealers, manual_returns
WITH kept AS (
    SELECT b.* REPLACE (coalesce(m.returned_on, b.returned_on) AS returned_on),
           count(*) OVER (PARTITION BY b.email, vin) AS attempts,
           min(booked_on) OVER (PARTITION BY b.email, vin) AS first_booked_on
    FROM booking_master b
    LEFT JOIN manual_returns m ON m.stock_id = b.stock_id AND m.email = b.email
    QUALIFY row_number() OVER (
        PARTITION BY b.email, vin ORDER BY won DESC, booked_on DESC, reservation_id DESC
    ) = 1
)
SELECT reservation_id, email, vin, stock_id, attempts, first_booked_on, booked_on, price, payment,
       category, bucket, dealer_group, listing_id, dealer, channel, hub_type, region,
       delivered_on, cancelled_on, returned_on,
       coalesce(cancelled_on, returned_on) AS ended_on,
       delivered_on IS NULL AND ended_on IS NULL AS active
FROM kept
JOIN booking_categories USING (reservation_id)
JOIN booking_dealers USING (reservation_id)
