-- uses: stock_origin, listing_facts
SELECT DISTINCT opportunity_id, v.vehicle_id, v.stock_id, from_rental, from_lease, typed,
       EXISTS (FROM listing_facts l WHERE l.third_party AND l.vin = v.vin AND l.vin <> '')
           AS vin_listed,
       coalesce(lower(b2b) = 'true', false) AS b2b
FROM (SELECT opportunity_id, b2b, unnest(interests) AS interest FROM opportunities)
JOIN vehicles v ON v.vehicle_id = interest.vehicle_id
JOIN stock_origin s ON s.stock_id = v.stock_id
WHERE from_rental OR from_lease OR typed
