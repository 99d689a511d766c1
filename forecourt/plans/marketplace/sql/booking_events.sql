-- One row per date of a unique booking, with its month.
-- uses: unique_bookings
SELECT *, date_trunc('month', day)::DATE AS month_start
FROM (
    SELECT *, 'booked' AS event, first_booked_on AS day FROM unique_bookings
    UNION ALL SELECT *, 'delivered', delivered_on FROM unique_bookings
    UNION ALL SELECT *, 'returned', returned_on FROM unique_bookings
    UNION ALL SELECT *, 'cancelled', cancelled_on FROM unique_bookings
    UNION ALL SELECT *, 'ended', ended_on FROM unique_bookings
)
WHERE day IS NOT NULL
