-- uses: booking_events
SELECT section, label, month_start,
       count(*) FILTER (event = 'booked') AS bookings,
       count(*) FILTER (event = 'delivered') AS delivered,
       count(*) FILTER (event = 'returned') AS returned,
       count(*) FILTER (event = 'cancelled') AS cancelled,
       delivered - returned AS net_delivered,
       round(1000 * net_delivered / nullif(delivered + cancelled, 0)) / 10 AS net_rate
FROM (
    SELECT 'monthly' AS section, 'all' AS label, * FROM booking_events WHERE bucket = 'core'
    UNION ALL SELECT 'affiliated', 'all', * FROM booking_events WHERE bucket = 'affiliated'
    UNION ALL SELECT 'by_category', category, * FROM booking_events
    UNION ALL SELECT 'by_dealer', dealer, * FROM booking_events WHERE bucket = 'core'
)
GROUP BY 1, 2, 3
