SELECT stock_id,
       min(inventory_date) OVER stock AS first_published_on,
       inventory_date AS last_published_on,
       count(DISTINCT inventory_date) OVER stock AS published_days,
       status, hub, region_name, published_price
FROM inventory_days
WHERE stock_id IS NOT NULL AND country = 'MX' AND flag_published = 1
WINDOW stock AS (PARTITION BY stock_id)
QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY inventory_date DESC) = 1
