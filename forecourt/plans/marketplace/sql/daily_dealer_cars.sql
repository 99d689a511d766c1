-- uses: daily_inventory
SELECT inventory_date, count(*) AS published_cars,
       coalesce(sum(view_count), 0)::BIGINT AS total_views,
       total_views / published_cars AS views_per_car
FROM daily_inventory
WHERE business_unit = 'third_party'
GROUP BY inventory_date
