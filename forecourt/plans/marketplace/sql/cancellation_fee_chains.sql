-- uses: unique_bookings
WITH placed AS (
    SELECT *, cancelled_on IS NOT NULL AND delivered_on IS NULL AS lapsed,
           row_number() OVER (PARTITION BY email ORDER BY booked_on, reservation_id) AS place,
           count(*) OVER (PARTITION BY email) AS last_place
    FROM unique_bookings
    WHERE email <> ''
)
SELECT b.reservation_id, b.email, e.reservation_id AS last_reservation_id,
       (e.place - b.place)::INTEGER AS links,
       CASE WHEN e.lapsed THEN 'cancelled'
            WHEN e.delivered_on IS NULL THEN 'open'
            WHEN e.bucket = 'core' THEN 'core_delivery'
            ELSE 'other_delivery' END AS ending,
       if(ending IN ('cancelled', 'core_delivery'), 3500, 0)::DECIMAL(20, 2) AS income
FROM placed b
JOIN placed e
  ON e.email = b.email AND e.place >= b.place AND (NOT e.lapsed OR e.place = e.last_place)
WHERE b.lapsed AND b.bucket = 'core'
QUALIFY row_number() OVER (PARTITION BY b.reservation_id ORDER BY e.place) = 1
