-- Every listing with the fields of its JSON details and the tests that pick dealer stock.
SELECT * EXCLUDE (doc),
       doc ->> 'vin' AS vin,
       CASE WHEN json_type(doc, '$.km') = 'DOUBLE'
              OR regexp_full_match(doc ->> 'km', '-?\d+(\.\d+)?')
            THEN try_cast(doc ->> 'km' AS DECIMAL(20, 2)) END AS km,
       coalesce(lower(business_unit) = 'third_party', false) AS third_party,
       coalesce(lower(dealer_name) = 'test dealer', false) AS test_dealer
FROM (SELECT *, CASE WHEN json_valid(details) THEN details END AS doc FROM listings)
