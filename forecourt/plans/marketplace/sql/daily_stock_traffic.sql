-- uses: stock_dealers
SELECT DISTINCT stock_id, inventory_date, coalesce(view_count, 0) AS view_count,
       coalesce(flag_published, 0) AS flag_published
FROM inventory_days
SEMI JOIN stock_dealers USING (stock_id)
WHERE country = 'MX' AND inventory_date >= DATE '2025-10-12'
