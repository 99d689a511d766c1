-- uses: booking_master
SELECT reservation_id, email, stock_id, vin, booked_on, won,
       known AND booked_on = latest AS effective,
       CASE WHEN known THEN earliest END AS first_booked_on,
       delivered_on, cancelled_on,
       effective AND cancelled_on IS NOT NULL AS real_cancellation
FROM (
    SELECT *, email IS NOT NULL AND vin IS NOT NULL AS known,
           min(booked_on) OVER (PARTITION BY email, vin) AS earliest,
           max(booked_on) OVER (PARTITION BY email, vin) AS latest
    FROM (
        SELECT *
        FROM booking_master
        QUALIFY row_number() OVER (
            PARTITION BY email, stock_id ORDER BY won DESC, booked_on DESC, reservation_id DESC
        ) = 1
    )
)
