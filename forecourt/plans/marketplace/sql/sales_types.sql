-- uses: unique_bookings, booking_master
SELECT reservation_id, u.delivered_on, (u.booked_on - supply_date)::INTEGER AS held_days,
       CASE WHEN supply_offer = 'seven_days' THEN 'seven_days'
            WHEN supply_deal ILIKE '%deals rental%' THEN 'rental_deal'
            WHEN supply_deal ILIKE '%rental%' THEN 'rental_bulk'
            WHEN supply_deal ILIKE '%bulk%' THEN 'bulk'
            WHEN supply_type = 'B2B' AND coalesce(supply_deal, '') NOT ILIKE '%oportunidad%'
                THEN 'trade'
            WHEN NOT b.b2b AND held_days <= 30 THEN 'fast'
            WHEN held_days BETWEEN 31 AND 170 THEN 'aging'
            WHEN held_days > 170 THEN 'overaged'
            WHEN NOT b.b2b THEN 'retail'
            ELSE 'other' END AS sales_type
FROM unique_bookings u
JOIN booking_master b USING (reservation_id)
JOIN reservations USING (reservation_id)
LEFT JOIN vehicles USING (vehicle_id)
WHERE u.delivered_on IS NOT NULL
