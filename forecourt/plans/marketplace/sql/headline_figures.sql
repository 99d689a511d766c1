-- uses: kpi_report
SELECT *
FROM (
    SELECT period_start AS month_start,
           unnest(['avg_published', 'total_views', 'opportunity_count', 'bookings', 'net_delivered',
                   'net_rate']) AS metric,
           unnest([avg_published, total_views, opportunity_count, bookings, delivered - returned,
                   net_rate]) AS value
    FROM kpi_report
    WHERE grain = 'month'
)
WHERE value IS NOT NULL
