-- uses: daily_inventory, opportunity_interests, hub_appointments, booking_events
WITH facts AS (
    SELECT 'on_sale' AS event, inventory_date AS day, view_count
    FROM daily_inventory WHERE business_unit = 'third_party'
    UNION ALL BY NAME SELECT created_on AS day, opportunity_id FROM opportunity_interests
    UNION ALL BY NAME SELECT 'visit' AS event, created_on AS day FROM hub_appointments
    UNION ALL BY NAME SELECT event, day FROM booking_events WHERE bucket = 'core'
)
SELECT grain, date_trunc(grain, day)::DATE AS period_start,
       count(*) FILTER (event = 'on_sale')
           / nullif(count(DISTINCT day) FILTER (event = 'on_sale'), 0) AS avg_published,
       coalesce(sum(view_count), 0)::BIGINT AS total_views,
       count(DISTINCT opportunity_id) AS opportunity_count,
       count(*) FILTER (event = 'visit') AS appointment_count,
       count(*) FILTER (event = 'booked') AS bookings,
       count(*) FILTER (event = 'delivered') AS delivered,
       count(*) FILTER (event = 'returned') AS returned,
       count(*) FILTER (event = 'cancelled') AS cancelled,
       round(1000 * (delivered - returned) / nullif(delivered + cancelled, 0)) / 10 AS net_rate
FROM (SELECT *, unnest(['month', 'week']) AS grain FROM facts WHERE day IS NOT NULL)
GROUP BY 1, 2
