-- uses: listing_facts, current_listings
SELECT coalesce(dealer_name, 'unknown') AS dealer,
       CASE upper(status)
            WHEN 'AVAILABLE' THEN if(published, 'published', 'awaiting_publication')
            WHEN 'BOOKED' THEN 'booked'
            WHEN 'SOLD' THEN 'sold'
            WHEN 'SOLD_BY_DEALER' THEN 'sold'
            WHEN 'PENDING' THEN 'awaiting_approval'
            WHEN 'PENDING_APPROVAL' THEN 'awaiting_approval'
            ELSE 'inactive' END AS state,
       count(*) AS listing_count,
       count(*) FILTER (listing_id IN (SELECT listing_id FROM current_listings)) AS on_sale
FROM listing_facts
WHERE third_party AND NOT test_dealer
GROUP BY 1, 2
