-- The readable offers of every stock, numbered in order of time.
-- uses: listing_offers
SELECT stock_id, listing_id, offer_no,
       (row_number() OVER (
           PARTITION BY stock_id ORDER BY updated_at NULLS LAST, listing_id, offer_no
       ))::INTEGER AS step_no,
       price, updated_at::DATE AS changed_on
FROM listing_offers
WHERE price IS NOT NULL
