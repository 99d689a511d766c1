-- uses: listing_facts
WITH RECURSIVE links AS (
    SELECT DISTINCT trim(stock_id, ' ') AS stock, upper(trim(vin, ' ')) AS car_vin
    FROM (SELECT stock_id, vin FROM vehicles UNION ALL SELECT stock_id, vin FROM listing_facts)
    WHERE stock <> '' AND car_vin <> ''
), neighbours AS (
    SELECT DISTINCT a.stock, b.stock AS other FROM links a JOIN links b USING (car_vin)
), reachable (stock, other) AS (
    SELECT stock, other FROM neighbours
    UNION
    SELECT r.stock, n.other FROM reachable r JOIN neighbours n ON n.stock = r.other
)
SELECT r.stock AS stock_id, min(r.other) AS car_id, count(DISTINCT r.other) AS stock_count,
       count(DISTINCT l.car_vin) AS vin_count
FROM reachable r
JOIN links l ON l.stock = r.other
GROUP BY r.stock
