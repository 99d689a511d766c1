-- uses: site_views
SELECT stock_id, view_date, count(DISTINCT view_id) AS view_count,
       count(DISTINCT viewer) AS unique_viewers
FROM site_views
WHERE stock_id IS NOT NULL AND view_date IS NOT NULL
GROUP BY 1, 2
