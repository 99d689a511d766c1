-- uses: booking_events
SELECT month_start,
       count(*) FILTER (event = 'delivered') AS delivered,
       count(*) FILTER (event = 'returned') AS returned,
       count(*) FILTER (event = 'cancelled') AS cancelled,
       delivered - returned AS net_delivered,
       count(*) FILTER (event = 'ended') AS ended,
       round(1000 * delivered / nullif(delivered + cancelled, 0)) / 10 AS gross_rate,
       round(1000 * net_delivered / nullif(delivered + cancelled, 0)) / 10 AS net_rate
FROM booking_events
WHERE bucket = 'core' AND event <> 'booked'
GROUP BY month_start
