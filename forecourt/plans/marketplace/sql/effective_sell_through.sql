-- uses: effective_bookings, booking_master, booking_categories, manual_returns
SELECT date_trunc('month', day)::DATE AS month_start,
       count(*) FILTER (event = 'delivered') AS delivered,
       count(*) FILTER (event = 'returned') AS returned,
       count(*) FILTER (event = 'cancelled' AND effective) AS cancelled,
       count(*) FILTER (event = 'cancelled' AND identified AND NOT effective) AS technical,
       count(*) FILTER (event = 'cancelled' AND NOT identified) AS unidentified,
       delivered - returned AS net_delivered,
       round(1000 * delivered / nullif(delivered + cancelled, 0)) / 10 AS gross_rate,
       round(1000 * net_delivered / nullif(delivered + cancelled, 0)) / 10 AS net_rate
FROM (
    SELECT effective, e.email IS NOT NULL AND e.vin IS NOT NULL AS identified,
           unnest(['delivered', 'returned', 'cancelled']) AS event,
           unnest([e.delivered_on, coalesce(m.returned_on, b.returned_on), e.cancelled_on]) AS day
    FROM effective_bookings e
    JOIN booking_master b USING (reservation_id)
    JOIN booking_categories USING (reservation_id)
    LEFT JOIN manual_returns m ON m.stock_id = e.stock_id AND m.email = e.email
    WHERE bucket = 'core'
)
WHERE day IS NOT NULL
GROUP BY 1
