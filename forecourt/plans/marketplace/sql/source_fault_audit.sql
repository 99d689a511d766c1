-- uses: booking_master, booking_categories, opportunity_outcomes, stock_origin
SELECT 'vin_mismatch' AS check_name, count(*) AS checked, count(*) FILTER (NOT vin_listed) AS failed
FROM booking_master WHERE typed
UNION ALL
SELECT 'unclassified', count(*), count(*) FILTER (category = 'unclassified')
FROM booking_categories
UNION ALL
SELECT 'delivery_before_booking', count(delivered_on), count(*) FILTER (delivered_on < booked_on)
FROM booking_master
UNION ALL
SELECT 'won_without_transfer', count(*),
       count(*) FILTER (delivery_source IS DISTINCT FROM 'transfer')
FROM opportunity_outcomes WHERE won
UNION ALL
SELECT 'vin_with_many_stocks', count(*), count(*) FILTER (stocks > 1)
FROM (SELECT count(DISTINCT stock_id) AS stocks FROM vehicles WHERE vin <> '' GROUP BY vin)
UNION ALL
SELECT 'rental_missed_by_dealer_name', count(*), count(*) FILTER (NOT fleet_listed)
FROM stock_origin WHERE from_rental
UNION ALL
SELECT 'corrupt_guide_price', count(guide_price), count(*) FILTER (guide_price <= 10000)
FROM guide_prices
