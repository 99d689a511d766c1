-- uses: listing_facts, listing_offers, latest_guide_prices, daily_inventory
WITH latest_offers AS (
    SELECT listing_id, price, suggested_price
    FROM listing_offers
    QUALIFY row_number() OVER (
        PARTITION BY listing_id
        ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, offer_no DESC
    ) = 1
), latest_days AS (
    SELECT stock_id, hub, region_name
    FROM daily_inventory
    QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY inventory_date DESC) = 1
)
SELECT listing_id, stock_id, dealer_name, zone_name, status, sku, make, model, model_year, vin, km,
       price, suggested_price, market_price, guide_price, guide_buy_price,
       coalesce(published_on, CASE status WHEN 'AVAILABLE' THEN created_at::DATE END)
           AS published_on,
       CASE status WHEN 'BOOKED' THEN updated_at::DATE END AS reserved_on,
       created_at::DATE AS entered_on,
       hub AS last_hub,
       region_name AS last_region
FROM listing_facts
LEFT JOIN latest_offers USING (listing_id)
LEFT JOIN latest_guide_prices USING (sku)
LEFT JOIN latest_days USING (stock_id)
WHERE third_party AND NOT test_dealer AND published AND upper(status) IN ('AVAILABLE', 'BOOKED')
