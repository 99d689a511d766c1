-- uses: unique_bookings
SELECT if(is_total, 'all', channel) AS channel, is_total,
       count(*) AS bookings,
       count(delivered_on) AS delivered,
       count(returned_on) AS returned,
       count(cancelled_on) AS cancelled,
       delivered - returned AS net_delivered,
       round(1000 * delivered / nullif(delivered + cancelled, 0)) / 10 AS gross_rate,
       round(1000 * net_delivered / nullif(delivered + cancelled, 0)) / 10 AS net_rate
FROM unique_bookings, (VALUES (false), (true)) lines (is_total)
WHERE bucket = 'core'
GROUP BY 1, 2
