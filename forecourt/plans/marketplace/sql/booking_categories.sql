-- uses: booking_master, prior_client_pairs
SELECT reservation_id, same_client,
       CASE WHEN bought AND same_client THEN if(b2b, 'buyback_b2b', 'buyback')
            WHEN bought THEN if(b2b, 'resale_b2b', 'resale')
            WHEN typed OR vin_listed THEN if(b2b, 'dealer_b2b', 'dealer')
            ELSE 'unclassified' END AS category,
       CASE WHEN category IN ('dealer', 'buyback', 'buyback_b2b') THEN 'core'
            WHEN category = 'unclassified' THEN 'unclassified'
            ELSE 'affiliated' END AS bucket,
       CASE WHEN from_rental THEN 'rental' WHEN from_lease THEN 'lease' ELSE 'agencies' END
           AS dealer_group,
       (from_rental OR from_lease OR typed) AND (NOT b2b OR vin_listed) AS strict_universe
FROM (
    SELECT *,
           EXISTS (FROM prior_client_pairs p
                   WHERE p.vin = upper(trim(b.vin, ' ')) AND p.email = b.email) AS same_client
    FROM booking_master b
)
