-- uses: stock_dealers, daily_inventory, site_views, opportunity_interests, hub_appointments
-- uses: unique_bookings
WITH stock_facts AS (
    SELECT stock_id, 'on_sale' AS event, inventory_date AS day, view_count FROM daily_inventory
    UNION ALL BY NAME
    SELECT stock_id, view_date AS day, viewer FROM site_views WHERE viewer IS NOT NULL
    UNION ALL BY NAME SELECT stock_id, created_on AS day, opportunity_id FROM opportunity_interests
    UNION ALL BY NAME SELECT stock_id, 'visit' AS event, created_on AS day FROM hub_appointments
), facts AS (
    SELECT f.*, coalesce(dealer_name, 'unclassified') AS name
    FROM stock_facts f JOIN stock_dealers USING (stock_id)
    UNION ALL BY NAME
    SELECT dealer AS name, booked_on,
           unnest(['booked', 'delivered', 'returned', 'cancelled']) AS event,
           unnest([first_booked_on, delivered_on, returned_on, cancelled_on]) AS day
    FROM unique_bookings WHERE bucket = 'core'
), lines AS (
    SELECT coalesce(name, 'all') AS dealer, grouping(name) = 1 AS is_total,
           count(*) FILTER (event = 'on_sale') AS stock_days,
           coalesce(sum(view_count), 0)::BIGINT AS total_views,
           count(DISTINCT viewer) AS unique_viewers,
           count(DISTINCT opportunity_id) AS opportunity_count,
           count(*) FILTER (event = 'visit') AS appointment_count,
           count(*) FILTER (event = 'booked') AS bookings,
           count(*) FILTER (event = 'delivered') AS delivered,
           count(*) FILTER (event = 'returned') AS returned,
           count(*) FILTER (event = 'cancelled') AS cancelled,
           round(1000 * delivered / nullif(delivered + cancelled, 0)) / 10 AS gross_rate,
           round(1000 * (delivered - returned) / nullif(delivered + cancelled, 0)) / 10 AS net_rate,
           quantile_cont(day - booked_on, 0.5) FILTER (event = 'delivered' AND day >= booked_on)
               AS median_delivery_days
    FROM facts
    WHERE day BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
    GROUP BY ROLLUP (name)
)
SELECT dealer, is_total,
       if(is_total, NULL, rank() OVER (PARTITION BY is_total ORDER BY delivered DESC))::INTEGER
           AS place,
       * EXCLUDE (dealer, is_total)
FROM lines
