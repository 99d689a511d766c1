SELECT DISTINCT upper(trim(v.vin, ' ')) AS vin, lower(trim(r.email, ' ')) AS email
FROM reservations r
JOIN vehicles v USING (vehicle_id)
WHERE coalesce(r.is_deleted, 'false') = 'false' AND r.country = '484'
  AND lower(v.vehicle_type) = 'third_party' AND v.vin <> '' AND r.email <> ''
