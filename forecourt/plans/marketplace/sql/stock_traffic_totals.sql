-- uses: stock_dealers, stock_origin, site_views
SELECT stock_id,
       CASE WHEN region_name ILIKE 'cdmx%' THEN 'CDMX'
            WHEN region_name ILIKE 'cuerna-puebla' THEN 'Puebla'
            WHEN region_name ILIKE 'monterrey' THEN 'Monterrey'
            WHEN region_name ILIKE 'guadalajara' THEN 'Guadalajara'
            WHEN region_name ILIKE 'queretaro' THEN 'Queretaro'
            ELSE region_name END AS region,
       hub,
       count(DISTINCT inventory_date) AS published_days,
       max(flag_visitable) AS visitable,
       (SELECT count(DISTINCT viewer) FROM site_views v
        WHERE v.stock_id = i.stock_id
          AND view_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31') AS unique_viewers
FROM inventory_days i
WHERE inventory_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' AND flag_published = 1
  AND (stock_id IN (SELECT stock_id FROM stock_dealers)
       OR stock_id IN (SELECT stock_id FROM stock_origin WHERE rental_recent))
GROUP BY 1, 2, 3
