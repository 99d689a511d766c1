-- uses: stock_dealers
SELECT stock_id, coalesce(dealer_name, 'unknown') AS dealer,
       sum(coalesce(view_count, 0))::BIGINT AS total_views,
       count(*) FILTER (flag_published = 1) AS published_days,
       total_views / nullif(published_days, 0) AS views_per_published_day
FROM (SELECT DISTINCT * FROM inventory_days WHERE country = 'MX')
JOIN stock_dealers USING (stock_id)
GROUP BY 1, 2
