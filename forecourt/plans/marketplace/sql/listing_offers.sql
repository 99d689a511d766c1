-- Every price offer with its position in the listing's log and its readable amounts.
SELECT listing_id, stock_id, offer_no::INTEGER AS offer_no, offer.created_at, offer.updated_at,
       CASE WHEN json_type(doc, '$.amount') = 'DOUBLE'
              OR regexp_full_match(doc ->> 'amount', '-?\d+(\.\d+)?')
            THEN try_cast(doc ->> 'amount' AS DECIMAL(20, 2)) END AS price,
       CASE WHEN json_type(doc, '$.suggestedPrice') = 'DOUBLE'
              OR regexp_full_match(doc ->> 'suggestedPrice', '-?\d+(\.\d+)?')
            THEN try_cast(doc ->> 'suggestedPrice' AS DECIMAL(20, 2)) END AS suggested_price
FROM (
    SELECT *, CASE WHEN json_valid(offer.details) THEN offer.details END AS doc
    FROM (
        SELECT listing_id, stock_id, unnest(offers) AS offer,
               generate_subscripts(offers, 1) AS offer_no
        FROM listings
    )
)
