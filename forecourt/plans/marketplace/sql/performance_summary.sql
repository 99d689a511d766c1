-- uses: daily_inventory, stock_dealers, booking_events
-- uses: booking_master, booking_categories, booking_dealers
WITH facts AS (
    SELECT 'on_sale' AS event, inventory_date AS day, published_price, market_price,
           if(dealer_name = 'Fleet Outlet', 'fleet', 'agencies') AS channel
    FROM daily_inventory JOIN stock_dealers USING (stock_id)
    UNION ALL BY NAME SELECT event, day, channel FROM booking_events WHERE bucket = 'core'
    UNION ALL BY NAME SELECT 'attempt' AS event, booked_on AS day, channel
    FROM booking_master
    JOIN booking_categories USING (reservation_id)
    JOIN booking_dealers USING (reservation_id)
    WHERE bucket = 'core'
), periods AS (
    SELECT grain, date_trunc(grain, day)::DATE AS period_start,
           if(is_total, 'all', channel) AS channel,
           count(*) FILTER (event = 'on_sale')
               / nullif(count(DISTINCT day) FILTER (event = 'on_sale'), 0) AS avg_published,
           avg(published_price) AS avg_price,
           avg(100 * published_price::DOUBLE / nullif(market_price, 0)) AS market_index,
           count(*) FILTER (event = 'booked') AS bookings,
           count(*) FILTER (event = 'delivered') AS delivered,
           count(*) FILTER (event = 'returned') AS returned,
           count(*) FILTER (event = 'cancelled') AS cancelled,
           count(*) FILTER (event = 'ended') AS ended,
           count(*) FILTER (event = 'attempt') AS gross_bookings
    FROM facts,
         (VALUES ('week', false), ('week', true), ('month', false), ('month', true))
             lines (grain, is_total)
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (period_end, ended, gross_before),
       delivered - returned AS net_delivered,
       (SELECT count(*) FROM unique_bookings b
        WHERE bucket = 'core' AND p.channel IN (b.channel, 'all') AND first_booked_on <= period_end
          AND coalesce(delivered_on > period_end, true)
          AND coalesce(ended_on > period_end, true)) AS open_at_close,
       round(1000 * delivered / nullif(delivered + cancelled, 0)) / 10 AS gross_rate,
       round(1000 * (delivered - returned) / nullif(delivered + cancelled, 0)) / 10 AS net_rate,
       100 * (gross_bookings - gross_before) / nullif(gross_before, 0) AS gross_change,
       100 * ended / nullif(bookings, 0) AS cancel_rate
FROM (
    SELECT *, if(grain = 'week', period_start + 6, last_day(period_start)) AS period_end,
           (SELECT gross_bookings FROM periods b
            WHERE b.grain = a.grain AND b.channel = a.channel
              AND b.period_start = date_trunc(a.grain, a.period_start - 1)) AS gross_before
    FROM periods a
) p
