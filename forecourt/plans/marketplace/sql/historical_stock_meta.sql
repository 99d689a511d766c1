-- uses: listing_facts, current_listings
WITH latest_days AS (
    SELECT stock_id, hub, region_name
    FROM inventory_days
    WHERE country = 'MX' AND flag_published = 1
    QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY inventory_date DESC) = 1
)
SELECT stock_id, km, market_price, published_on, hub, region_name
FROM listing_facts l
LEFT JOIN latest_days USING (stock_id)
WHERE third_party AND stock_id IS NOT NULL
  AND NOT EXISTS (FROM current_listings c WHERE c.stock_id = l.stock_id)
QUALIFY row_number() OVER (
    PARTITION BY stock_id ORDER BY updated_at DESC NULLS LAST, listing_id DESC
) = 1
