-- uses: unique_bookings
WITH lines AS (
    SELECT channel,
           unnest(generate_series(DATE '2025-07-01', DATE '2026-04-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM (SELECT unnest(['fleet', 'agencies']) AS channel)
), counted AS (
    SELECT month_start, lines.channel,
           count(*) FILTER (date_trunc('month', delivered_on) = month_start) AS delivered,
           count(*) FILTER (date_trunc('month', returned_on) = month_start) AS returned,
           count(*) FILTER (date_trunc('month', cancelled_on) = month_start) AS cancelled,
           delivered - returned AS net_delivered,
           count(*) FILTER (first_booked_on <= last_day(month_start)
                            AND coalesce(delivered_on > last_day(month_start), true)
                            AND coalesce(ended_on > last_day(month_start), true)) AS open_at_close,
           avg(if(payment = 'financed', 100, 0))
               FILTER (date_trunc('month', first_booked_on) = month_start) AS financed_pct,
           avg(100 * price::DOUBLE / nullif(market_price, 0))
               FILTER (date_trunc('month', first_booked_on) = month_start) AS price_index
    FROM lines
    LEFT JOIN unique_bookings b ON b.channel = lines.channel AND b.bucket = 'core'
    LEFT JOIN listings USING (listing_id)
    GROUP BY 1, 2
)
SELECT month_start, channel, delivered, returned, cancelled, net_delivered,
       100 * (net_delivered - lag(net_delivered) OVER months)
           / nullif(lag(net_delivered) OVER months, 0) AS net_change,
       round(1000 * net_delivered / nullif(delivered + cancelled, 0)) / 10 AS net_rate,
       open_at_close, financed_pct, price_index
FROM counted
WINDOW months AS (PARTITION BY channel ORDER BY month_start)
