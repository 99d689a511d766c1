-- uses: unique_bookings, car_postings
SELECT *, if(invoiced_on > delivered_on, invoiced_on, delivered_on) AS recognized_on
FROM (
    SELECT reservation_id, stock_id, category, delivered_on,
           (SELECT min(transaction_date) FROM car_postings p
            WHERE p.stock_id = b.stock_id AND account_number = '401-001'
              AND transaction_type = 'Invoice' AND transaction_date >= first_booked_on)
               AS invoiced_on
    FROM unique_bookings b
    WHERE delivered_on IS NOT NULL
)
