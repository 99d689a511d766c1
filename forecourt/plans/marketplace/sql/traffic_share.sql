-- uses: stock_dealers
SELECT date_trunc('month', inventory_date)::DATE AS month_start,
       coalesce(sum(view_count) FILTER (of_dealer), 0)::BIGINT AS dealer_views,
       coalesce(sum(view_count) FILTER (flag_special = 0), 0)::BIGINT AS site_views,
       100 * dealer_views / nullif(site_views, 0) AS share_pct,
       dealer_views / nullif(count(*) FILTER (of_dealer AND flag_published = 1), 0)
           AS dealer_views_per_day,
       site_views / nullif(count(*) FILTER (flag_special = 0 AND flag_published = 1), 0)
           AS site_views_per_day
FROM (
    SELECT DISTINCT *, stock_id IN (SELECT stock_id FROM stock_dealers) AS of_dealer
    FROM inventory_days
    WHERE country = 'MX' AND stock_id IS NOT NULL
)
GROUP BY 1
