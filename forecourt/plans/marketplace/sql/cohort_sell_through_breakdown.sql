-- uses: unique_bookings
SELECT dimension, coalesce(value, 'unknown') AS label, month_start,
       count(*) AS bookings,
       count(delivered_on) AS delivered,
       count(returned_on) AS returned,
       count(cancelled_on) AS cancelled,
       count(ended_on) AS ended,
       count(*) FILTER (active) AS still_active,
       delivered - returned AS net_delivered,
       round(1000 * delivered / nullif(delivered + cancelled, 0)) / 10 AS gross_rate,
       round(1000 * net_delivered / nullif(delivered + cancelled, 0)) / 10 AS net_rate,
       ended / bookings AS cancel_share,
       returned / bookings AS return_share,
       last_day(month_start) + 60 <= DATE '2026-04-12' AS mature
FROM (
    SELECT *, date_trunc('month', first_booked_on)::DATE AS month_start,
           unnest(['category', 'dealer', 'channel', 'hub_type', 'payment', 'region']) AS dimension,
           unnest([category, dealer, channel, hub_type, payment, region]) AS value
    FROM unique_bookings
)
WHERE bucket = 'core'
GROUP BY 1, 2, 3
