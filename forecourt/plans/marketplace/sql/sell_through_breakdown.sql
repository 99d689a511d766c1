-- uses: booking_events
SELECT dimension, coalesce(value, 'unknown') AS label, month_start,
       count(*) FILTER (event = 'delivered') AS delivered,
       count(*) FILTER (event = 'returned') AS returned,
       count(*) FILTER (event = 'cancelled') AS cancelled,
       delivered - returned AS net_delivered,
       round(1000 * delivered / nullif(delivered + cancelled, 0)) / 10 AS gross_rate,
       round(1000 * net_delivered / nullif(delivered + cancelled, 0)) / 10 AS net_rate
FROM (
    SELECT event, month_start,
           unnest(['category', 'dealer', 'channel', 'hub_type', 'payment', 'region']) AS dimension,
           unnest([category, dealer, channel, hub_type, payment, region]) AS value
    FROM booking_events
    WHERE bucket = 'core' AND event <> 'booked'
)
GROUP BY 1, 2, 3
