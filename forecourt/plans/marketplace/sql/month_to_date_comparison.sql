-- uses: booking_events
SELECT channels.channel, metric,
       count(*) FILTER (day BETWEEN DATE '2026-04-01' AND DATE '2026-04-12') AS this_month,
       count(*) FILTER (day BETWEEN DATE '2026-03-01' AND DATE '2026-03-31') AS last_month,
       count(*) FILTER (day BETWEEN DATE '2026-03-01' AND DATE '2026-03-12') AS last_month_to_date,
       100 * (this_month - last_month) / nullif(last_month, 0) AS vs_last_month,
       100 * (this_month - last_month_to_date) / nullif(last_month_to_date, 0)
           AS vs_last_month_to_date
FROM (
    SELECT channel, unnest(['booked', 'delivered', 'cancelled', 'returned']) AS metric
    FROM (SELECT unnest(['fleet', 'agencies', 'all']) AS channel)
) channels
LEFT JOIN booking_events e
       ON e.bucket = 'core' AND e.event = metric AND channels.channel IN (e.channel, 'all')
GROUP BY 1, 2
