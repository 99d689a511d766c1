-- uses: car_postings, listing_facts
WITH receipts AS (
    SELECT *,
           CASE WHEN isfinite(stock_number) THEN trunc(stock_number)::HUGEINT::VARCHAR END AS digits
    FROM car_postings
    WHERE account_number = '116-001' AND transaction_type = 'Item Receipt'
), stocks AS (
    SELECT stock_id FROM receipts
    UNION SELECT digits FROM receipts
    UNION SELECT stock_id FROM vehicles
    UNION SELECT stock_id FROM listings
), flagged AS (
    SELECT stock_id,
           EXISTS (FROM receipts r WHERE r.stock_id = s.stock_id) AS bought,
           EXISTS (FROM receipts r WHERE r.stock_id = s.stock_id
                   AND r.entity_name ILIKE '%rental fleet%') AS from_rental,
           EXISTS (FROM receipts r WHERE r.stock_id = s.stock_id
                   AND r.entity_name ILIKE '%lease fleet%') AS from_lease,
           EXISTS (FROM vehicles v WHERE v.stock_id = s.stock_id AND v.supply_country = 'MX'
                   AND v.supply_date >= DATE '2025-01-01') AS supplied,
           EXISTS (FROM receipts r WHERE r.digits = s.stock_id) AS bought_by_number,
           EXISTS (FROM vehicles v WHERE v.stock_id = s.stock_id AND trim(v.stock_id, ' ') <> ''
                   AND lower(v.vehicle_type) = 'third_party') AS typed,
           EXISTS (FROM listing_facts l WHERE l.stock_id = s.stock_id AND l.third_party
                   AND starts_with(l.dealer_name, 'Fleet Outlet')) AS fleet_listed
    FROM stocks s
)
SELECT stock_id, bought, from_rental, from_lease, from_rental AND supplied AS rental_recent,
       bought_by_number, typed, fleet_listed
FROM flagged
WHERE bought OR bought_by_number OR typed OR fleet_listed
