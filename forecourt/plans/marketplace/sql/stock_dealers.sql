-- uses: listing_facts
SELECT stock_id, listing_id, dealer_name, zone_name, vin,
       count(*) OVER (PARTITION BY stock_id) AS listing_count,
       count(DISTINCT dealer_name) OVER (PARTITION BY stock_id) AS dealer_count
FROM listing_facts
WHERE third_party AND NOT test_dealer AND stock_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stock_id
    ORDER BY dealer_name IS NULL, updated_at DESC NULLS LAST, listing_id DESC
) = 1
