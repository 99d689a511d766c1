-- uses: kpi_report
SELECT period_start AS month_start, * EXCLUDE (grain, period_start),
       delivered - returned AS net_delivered,
       total_views / (avg_published * day(last_day(period_start))) AS views_per_car_day
FROM kpi_report
WHERE grain = 'month'
