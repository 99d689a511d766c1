-- uses: hub_appointments, dealer_car_averages
WITH visits AS (
    SELECT *, date_trunc('month', created_on)::DATE AS made_in,
           date_trunc('month', activity_on)::DATE AS held_in,
           count(*) OVER (PARTITION BY opportunity_id, date_trunc('month', activity_on))
               AS of_client
    FROM hub_appointments
), months AS (
    SELECT made_in AS month_start FROM visits UNION SELECT held_in FROM visits
)
SELECT month_start,
       count(*) FILTER (made_in = month_start) AS created,
       count(*) FILTER (held_in = month_start) AS scheduled,
       count(DISTINCT stock_id) FILTER (held_in = month_start) AS cars,
       count(DISTINCT opportunity_id) FILTER (held_in = month_start AND of_client > 1)
           AS multi_visit_opportunities,
       100 * cars / avg_published AS cars_pct,
       scheduled / avg_published / day(last_day(month_start)) AS visits_per_car_day
FROM months
JOIN visits ON month_start IN (made_in, held_in)
LEFT JOIN dealer_car_averages USING (month_start)
GROUP BY month_start, avg_published
