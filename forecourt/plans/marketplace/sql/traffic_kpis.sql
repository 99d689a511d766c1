-- uses: stock_dealers, site_views, dealer_car_averages
SELECT month_start,
       sum(coalesce(view_count, 0))::BIGINT AS total_views,
       count(DISTINCT stock_id) FILTER (view_count > 0) AS cars_viewed,
       count(*) FILTER (flag_published = 1) AS published_days,
       total_views / nullif(published_days, 0) AS views_per_published_day,
       100 * cars_viewed / avg_published AS viewed_pct,
       (SELECT count(DISTINCT viewer) FROM site_views JOIN stock_dealers USING (stock_id)
        WHERE date_trunc('month', view_date) = d.month_start) AS unique_viewers
FROM (
    SELECT DISTINCT *, date_trunc('month', inventory_date)::DATE AS month_start
    FROM inventory_days
    SEMI JOIN stock_dealers USING (stock_id)
    WHERE country = 'MX'
) d
LEFT JOIN dealer_car_averages USING (month_start)
GROUP BY month_start, avg_published
