-- uses: stock_dealers, current_listings, stock_view_totals
SELECT s.stock_id, s.dealer_name,
       coalesce(nullif(CASE WHEN s.dealer_name IS DISTINCT FROM 'Fleet Outlet' THEN l.dealer_region
                            WHEN s.zone_name LIKE 'Outlet - %' THEN s.zone_name[10:] END, ''),
                'unknown') AS region,
       EXISTS (FROM current_listings c WHERE c.stock_id = s.stock_id) AS on_sale,
       coalesce(v.total_views, 0) AS total_views,
       coalesce(v.published_days, 0) AS published_days,
       v.views_per_published_day
FROM stock_dealers s
JOIN listings l ON l.listing_id = s.listing_id
LEFT JOIN stock_view_totals v ON v.stock_id = s.stock_id
