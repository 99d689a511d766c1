-- uses: site_views, stock_dealers
SELECT if(is_total, 'all', coalesce(dealer_name, 'unknown')) AS dealer, is_total,
       count(DISTINCT viewer) AS unique_viewers
FROM site_views JOIN stock_dealers USING (stock_id), (VALUES (false), (true)) lines (is_total)
WHERE view_date IS NOT NULL AND viewer IS NOT NULL
GROUP BY 1, 2
