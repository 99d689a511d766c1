-- uses: listing_facts, site_views
SELECT inventory_date, dealer_name,
       count(*) AS published_cars,
       sum(coalesce(view_count, 0))::BIGINT AS total_views,
       sum((SELECT count(DISTINCT viewer) FROM site_views v
            WHERE v.stock_id = d.stock_id AND v.view_date = d.inventory_date))::BIGINT
           AS unique_views,
       round(100 * total_views / published_cars) / 100 AS views_per_car
FROM (
    SELECT DISTINCT stock_id, inventory_date, view_count, dealer_name
    FROM inventory_days
    JOIN listing_facts USING (stock_id)
    WHERE inventory_date >= DATE '2025-12-01' AND flag_published = 1
      AND third_party AND NOT test_dealer AND dealer_name IS NOT NULL
) d
GROUP BY 1, 2
