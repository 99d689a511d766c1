-- The live reservations of real clients, with the VIN of their vehicle.
SELECT r.* REPLACE (lower(trim(r.email, ' ')) AS email), v.vin,
       (r.created_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/Mexico_City')::DATE AS booked_on
FROM reservations r
LEFT JOIN vehicles v USING (vehicle_id)
WHERE r.country = '484'
  AND (r.is_deleted IS NULL OR r.is_deleted = 'false')
  AND (r.email IS NULL
       OR NOT (lower(r.email) LIKE '%@staff.example'
               OR lower(r.email) IN ('tester1@example.org', 'tester2@example.org')))
