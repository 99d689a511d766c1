-- uses: stock_origin
SELECT date_trunc('month', supply_date)::DATE AS month_start,
       CASE WHEN from_rental THEN 'rental' WHEN from_lease THEN 'lease' ELSE 'other' END
           AS supplier,
       coalesce(supply_offer, 'unknown') AS offer_type,
       count(*) AS cars
FROM (
    SELECT *
    FROM stock_origin JOIN vehicles USING (stock_id)
    WHERE bought AND supply_country = 'MX' AND supply_date >= DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY supply_date, vehicle_id) = 1
)
GROUP BY ALL
