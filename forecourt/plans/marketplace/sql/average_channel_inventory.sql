-- uses: daily_inventory, stock_dealers
SELECT date_trunc('month', inventory_date)::DATE AS month_start,
       if(dealer_name = 'Fleet Outlet', 'fleet', 'agencies') AS channel,
       count(*) AS stock_days,
       count(DISTINCT inventory_date) AS days_seen,
       count(DISTINCT stock_id) AS cars,
       stock_days / days_seen AS avg_published
FROM daily_inventory
JOIN stock_dealers USING (stock_id)
GROUP BY 1, 2
