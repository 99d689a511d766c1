-- uses: daily_inventory
SELECT date_trunc('month', inventory_date)::DATE AS month_start, business_unit,
       count(*) AS stock_days,
       count(DISTINCT inventory_date) AS days_seen,
       count(DISTINCT stock_id) AS cars,
       stock_days / days_seen AS avg_published
FROM daily_inventory
GROUP BY 1, 2
