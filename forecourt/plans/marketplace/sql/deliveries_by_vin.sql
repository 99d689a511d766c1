-- uses: stock_origin, opportunity_outcomes
WITH chosen AS (
    SELECT own.stock_id, r.reservation_id, r.stock_id AS sold_stock_id, o.delivered_on,
           o.delivery_source
    FROM vehicles own
    JOIN vehicles sold ON upper(trim(sold.vin, ' ')) = nullif(upper(trim(own.vin, ' ')), '')
    JOIN reservations r ON r.vehicle_id = sold.vehicle_id
    JOIN opportunity_outcomes o USING (opportunity_id)
    WHERE coalesce(r.is_deleted, 'false') = 'false'
      AND (o.delivery_source = 'transfer' OR (o.won AND o.delivered_on IS NOT NULL))
    QUALIFY row_number() OVER (
        PARTITION BY own.stock_id
        ORDER BY o.delivery_source = 'transfer' DESC, o.delivered_on, r.reservation_id
    ) = 1
)
SELECT stock_id, reservation_id, sold_stock_id, delivered_on, delivery_source,
       coalesce(sold_stock_id <> stock_id, false) AS restocked
FROM stock_origin
LEFT JOIN chosen USING (stock_id)
WHERE fleet_listed
