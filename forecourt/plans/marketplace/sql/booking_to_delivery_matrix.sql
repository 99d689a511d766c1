-- uses: unique_bookings
SELECT bucket,
       date_trunc('month', first_booked_on)::DATE AS booking_month,
       date_trunc('month', delivered_on)::DATE AS delivery_month,
       date_diff('month', first_booked_on, delivered_on)::INTEGER AS months_later,
       count(*) AS delivered,
       count(*) - count(returned_on) AS kept,
       avg(price) AS avg_price
FROM unique_bookings
WHERE delivered_on IS NOT NULL
GROUP BY 1, 2, 3, 4
