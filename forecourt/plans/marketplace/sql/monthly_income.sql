-- uses: dealer_fees, cancellation_fee_chains
WITH earnings AS (
    SELECT delivered_on AS day, dealer, basis, fee FROM dealer_fees
    UNION ALL BY NAME
    SELECT cancelled_on AS day, dealer, income AS kept_fee
    FROM cancellation_fee_chains JOIN unique_bookings USING (reservation_id)
    WHERE ending IN ('cancelled', 'core_delivery')
)
SELECT date_trunc('month', day)::DATE AS month_start,
       if(is_total, 'all', dealer) AS dealer, is_total,
       count(basis) AS delivered,
       count(*) FILTER (basis IN ('flat', 'tiered')) AS billable,
       count(*) FILTER (basis = 'tiered' AND fee IS NULL) AS unpriced,
       coalesce(sum(fee), 0) AS service_fees,
       coalesce(sum(kept_fee), 0) AS cancellation_fees,
       service_fees + cancellation_fees AS income
FROM (SELECT *, unnest([false, true]) AS is_total FROM earnings)
GROUP BY 1, 2, 3
