-- uses: kpi_report
SELECT period_start AS month_start, avg_published,
       total_views / car_days AS views_per_car_day,
       opportunity_count / car_days AS opportunities_per_car_day,
       appointment_count / car_days AS appointments_per_car_day,
       100 * bookings / car_days AS booking_rate,
       100 * opportunity_count / nullif(total_views, 0) AS view_to_opportunity,
       100 * appointment_count / nullif(opportunity_count, 0) AS opportunity_to_appointment,
       100 * bookings / nullif(opportunity_count, 0) AS opportunity_to_booking,
       delivered - returned AS net_delivered, net_rate
FROM (SELECT *, avg_published * day(last_day(period_start)) AS car_days FROM kpi_report)
WHERE grain = 'month'
