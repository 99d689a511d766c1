-- uses: client_reservations
SELECT email, vin, reservation_id, stock_id,
       count(*) OVER (PARTITION BY email, vin) AS attempts,
       min(booked_on) OVER (PARTITION BY email, vin) AS first_booked_on,
       booked_on AS last_booked_on
FROM (SELECT * REPLACE (upper(trim(vin, ' ')) AS vin) FROM client_reservations)
WHERE email <> '' AND vin <> ''
QUALIFY row_number() OVER (
    PARTITION BY email, vin ORDER BY created_at DESC, reservation_id DESC
) = 1
