-- uses: current_listings
SELECT listing_id, c.stock_id, coalesce(c.dealer_name, 'unknown') AS dealer,
       if(dealer = 'Fleet Outlet', 'fleet', 'agencies') AS channel,
       coalesce(CASE WHEN channel = 'agencies' THEN dealer_region
                     WHEN c.zone_name LIKE 'Outlet - _%' THEN c.zone_name[10:]
                     WHEN last_hub ILIKE 'hq%' THEN 'Centro' END, 'unknown') AS region
FROM current_listings c
JOIN listings USING (listing_id)
