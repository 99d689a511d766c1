-- uses: booking_master, booking_history_funnel
WITH dated AS (
    SELECT 'a' AS side, [booked_on, delivered_on, cancelled_on, returned_on] AS dates
    FROM booking_master
    WHERE NOT b2b AND booked_on >= DATE '2025-09-01'
    UNION ALL
    SELECT 'b', [booked_on, final_delivery, final_cancel, returned_on] FROM booking_history_funnel
)
SELECT metric, date_trunc('month', day)::DATE AS month_start,
       count(*) FILTER (side = 'a') AS count_a,
       count(*) FILTER (side = 'b') AS count_b,
       count_a - count_b AS difference,
       difference BETWEEN -5 AND 5 AS agrees
FROM (
    SELECT side, unnest(['booked', 'delivered', 'cancelled', 'returned']) AS metric,
           unnest(dates) AS day
    FROM dated
)
WHERE day IS NOT NULL
GROUP BY 1, 2
