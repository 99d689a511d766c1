-- uses: booking_master, booking_categories, unique_bookings, dealer_car_averages
WITH gross AS (
    SELECT date_trunc('month', booked_on)::DATE AS month_start, count(*) AS n
    FROM booking_master JOIN booking_categories USING (reservation_id)
    WHERE bucket = 'core'
    GROUP BY 1
), kept AS (
    SELECT date_trunc('month', first_booked_on)::DATE AS month_start, count(*) AS n,
           count(*) FILTER (payment = 'financed') AS n_financed
    FROM unique_bookings
    WHERE bucket = 'core'
    GROUP BY 1
)
SELECT month_start,
       coalesce(gross.n, 0) AS gross_bookings,
       coalesce(kept.n, 0) AS unique_count,
       coalesce(n_financed, 0) AS financed,
       100 * n_financed / kept.n AS financed_pct,
       avg_published,
       100 * unique_count / avg_published / day(last_day(month_start)) AS booking_rate,
       100 * gross_bookings / avg_published / day(last_day(month_start)) AS gross_booking_rate
FROM gross
FULL JOIN kept USING (month_start)
LEFT JOIN dealer_car_averages USING (month_start)
