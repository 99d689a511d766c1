-- uses: stock_dealers
SELECT DISTINCT inventory_date, stock_id, status, hub, region_name, sku, km, market_price,
       published_price, view_count,
       if(stock_id IN (SELECT stock_id FROM stock_dealers), 'third_party', 'retail')
           AS business_unit
FROM inventory_days
WHERE stock_id IS NOT NULL AND country = 'MX' AND flag_published = 1
  AND upper(status) IN ('AVAILABLE', 'BOOKED')
