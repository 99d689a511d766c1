-- uses: unique_bookings
SELECT if(depth >= 1, bucket, 'all') AS bucket,
       if(depth >= 2, category, 'all') AS category,
       if(depth >= 3, dealer_group, 'all') AS dealer_group,
       depth,
       count(*) AS bookings,
       count(delivered_on) AS delivered,
       count(delivered_on) FILTER (returned_on IS NULL) AS kept
FROM (
    SELECT *, unnest([0, 1, 2, 3]) AS depth
    FROM unique_bookings
    WHERE bucket IN ('core', 'affiliated')
)
GROUP BY 1, 2, 3, 4
