-- uses: unique_bookings
WITH per_dealer AS (
    SELECT dealer, count(*) AS bookings, count(delivered_on) AS delivered,
           count(returned_on) AS returned
    FROM unique_bookings
    WHERE bucket = 'core'
    GROUP BY dealer
)
SELECT dealer, false AS is_total, (rank() OVER (ORDER BY delivered DESC))::INTEGER AS place,
       bookings, delivered, returned,
       100 * delivered / nullif(sum(delivered) OVER (), 0) AS delivered_pct
FROM per_dealer
UNION ALL
SELECT 'all', true, NULL, sum(bookings)::BIGINT, sum(delivered)::BIGINT, sum(returned)::BIGINT,
       CASE WHEN sum(delivered) > 0 THEN 100 END
FROM per_dealer
HAVING count(*) > 0
