-- uses: booking_master, booking_categories, listing_facts
WITH candidates AS (
    SELECT * FROM listing_facts WHERE third_party AND dealer_name IS NOT NULL
), matches AS (
    SELECT *
    FROM (
        SELECT b.reservation_id, 1 AS choice, c.*
        FROM booking_master b JOIN candidates c ON c.vin = b.vin AND c.vin <> ''
        UNION ALL
        SELECT b.reservation_id, 2, c.*
        FROM booking_master b JOIN candidates c ON c.stock_id = b.stock_id
    )
    QUALIFY row_number() OVER (
        PARTITION BY reservation_id ORDER BY choice, updated_at DESC NULLS LAST, listing_id DESC
    ) = 1
)
SELECT reservation_id, m.listing_id,
       CASE WHEN m.listing_id IS NOT NULL THEN m.dealer_name
            WHEN b.from_lease THEN 'Lease Fleet'
            WHEN b.from_rental OR c.category LIKE 'buyback%' THEN 'Fleet Outlet'
            ELSE 'unclassified' END AS dealer,
       if(dealer = 'Fleet Outlet', 'fleet', 'agencies') AS channel,
       if(lower(b.hub) LIKE '%hub%' OR lower(b.hub) LIKE 'hq%', 'own', 'partner') AS hub_type,
       coalesce(CASE WHEN channel = 'agencies' THEN m.dealer_region
                     WHEN m.zone_name LIKE 'Outlet - _%' THEN m.zone_name[10:]
                     WHEN lower(b.hub) LIKE 'hq%' THEN 'Centro' END,
                'unknown') AS region
FROM booking_master b
JOIN booking_categories c USING (reservation_id)
LEFT JOIN matches m USING (reservation_id)
