-- Amounts are whole cents and mileage is hundredths of a km, so that the tiers are exact.
-- uses: unique_bookings, listing_facts, latest_guide_prices, lead_milestones
WITH deliveries AS (
    SELECT reservation_id, dealer, delivered_on, price, dealer_fee, guide_buy_price,
           CASE WHEN returned_on IS NOT NULL THEN 'returned'
                WHEN payment = 'financed' THEN 'financed'
                WHEN EXISTS (FROM lead_milestones m
                             WHERE m.vin = b.vin AND m.vin <> '' AND signed_on IS NOT NULL)
                    THEN 'contract'
                WHEN channel = 'fleet' THEN 'tiered'
                WHEN dealer_fee IS NOT NULL THEN 'flat'
                ELSE 'no_agreement' END AS basis,
           CASE WHEN km IS NOT NULL AND model_year IS NOT NULL THEN
               least(greatest(km - 15000 * greatest(2026 - model_year, 0), 0), 48000) * 100
           END::HUGEINT AS excess
    FROM unique_bookings b
    LEFT JOIN listing_facts USING (listing_id)
    LEFT JOIN latest_guide_prices USING (sku)
    WHERE bucket = 'core' AND delivered_on IS NOT NULL
), rated AS (
    SELECT *,
           100 * (price * 100)::HUGEINT * 40000000
               // nullif((guide_buy_price * 100)::HUGEINT * (40000000 - excess), 0) AS whole_index,
           CASE WHEN basis <> 'tiered' OR whole_index IS NULL THEN NULL
                WHEN whole_index < 90 THEN 2.0 WHEN whole_index < 93 THEN 2.5
                WHEN whole_index < 96 THEN 3.0 WHEN whole_index < 100 THEN 4.0
                WHEN whole_index < 103 THEN 5.0 WHEN whole_index < 106 THEN 6.0
                ELSE 7.0 END AS pct
    FROM deliveries
)
SELECT reservation_id, dealer, delivered_on, basis, pct::DOUBLE AS fee_pct,
       CASE basis WHEN 'flat' THEN dealer_fee WHEN 'tiered' THEN round(price * pct * 0.01, 2)
            ELSE 0 END::DECIMAL(20, 2) AS fee
FROM rated
