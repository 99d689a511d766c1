-- uses: listing_facts, current_listings
SELECT *,
       (coalesce(sold_on, unpublished_on, DATE '2026-04-11')
        - coalesce(first_available_on, loaded_on))::INTEGER AS aging_days,
       aging_days > 120 AND listing_id IN (SELECT listing_id FROM current_listings) AS alert
FROM (
    SELECT listing_id, stock_id, dealer_name, created_at::DATE AS loaded_on,
           (SELECT min(inventory_date) FROM inventory_days i
            WHERE i.stock_id = l.stock_id AND upper(i.status) = 'AVAILABLE') AS first_available_on,
           (SELECT max(inventory_date) FROM inventory_days i WHERE i.stock_id = l.stock_id
            HAVING max(inventory_date) < DATE '2026-04-11') AS unpublished_on,
           CASE WHEN upper(status) IN ('SOLD', 'SOLD_BY_DEALER') THEN updated_at::DATE END
               AS sold_on
    FROM listing_facts l
    WHERE third_party AND NOT test_dealer
)
