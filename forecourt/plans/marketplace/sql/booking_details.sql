-- uses: booking_master
SELECT b.*, make, model, model_year, origin, stage
FROM booking_master b
JOIN reservations r USING (reservation_id)
LEFT JOIN vehicles v USING (vehicle_id)
LEFT JOIN opportunities o ON o.opportunity_id = b.opportunity_id
