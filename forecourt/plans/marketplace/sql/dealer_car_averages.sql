-- The average number of dealer cars on sale, per month.
-- uses: average_daily_inventory
SELECT month_start, avg_published FROM average_daily_inventory WHERE business_unit = 'third_party'
