-- uses: booking_master, booking_categories, booking_dealers, unique_bookings, opportunity_outcomes
SELECT b.reservation_id, b.opportunity_id, b.stock_id, b.vin, b.booked_on, b.price, r.origin,
       v.make, v.model, v.model_year, v.vehicle_type, o.stage, o.close_date, o.payment_code,
       x.delivery_source, c.category, d.dealer,
       u.reservation_id AS counted_as, u.reservation_id = b.reservation_id AS is_counted
FROM booking_master b
JOIN reservations r ON r.reservation_id = b.reservation_id
JOIN booking_categories c ON c.reservation_id = b.reservation_id
JOIN booking_dealers d ON d.reservation_id = b.reservation_id
JOIN unique_bookings u ON u.email IS NOT DISTINCT FROM b.email AND u.vin IS NOT DISTINCT FROM b.vin
LEFT JOIN vehicles v ON v.vehicle_id = r.vehicle_id
LEFT JOIN opportunities o ON o.opportunity_id = b.opportunity_id
LEFT JOIN opportunity_outcomes x ON x.opportunity_id = b.opportunity_id
