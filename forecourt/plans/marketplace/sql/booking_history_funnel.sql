-- uses: history_entries, stock_origin
SELECT opportunity_id, entry_no, booking_id, stock_id, email, booked_on,
       CASE payment WHEN 'Financing' THEN 'financed' WHEN 'Cash payment' THEN 'cash'
            ELSE payment END AS payment,
       (SELECT min(supply_date) FROM vehicles v WHERE v.stock_id = h.stock_id) AS purchased_on,
       (SELECT max(if(region_name ILIKE '%cdmx%', 'CDMX', region_name))
        FROM inventory_days i
        WHERE i.stock_id = h.stock_id AND i.inventory_date = h.booked_on) AS region,
       coalesce(completed_on, delivered_on,
                CASE WHEN is_sale AND gained THEN coalesce(declared_on, close_date) END)
           AS final_delivery,
       coalesce(cancelled_on,
                CASE WHEN is_sale AND lost
                     THEN coalesce(sale_cancelled_on, returned_on, close_date) END) AS final_cancel,
       returned_on
FROM (
    SELECT *,
           country = '484' AND record_type IN ('Venta', 'SalesAllies') AS is_sale,
           stage ILIKE 'closed won%' OR stage ILIKE 'cerrada ganada%'
               OR status ILIKE 'closed won%' AS gained,
           stage ILIKE 'closed lost%' OR stage ILIKE 'cerrada perdida%'
               OR status ILIKE 'closed lost%' AS lost
    FROM history_entries
) h
WHERE booked_on >= DATE '2025-09-01'
  AND b2b IS DISTINCT FROM 1
  AND lower(email) NOT LIKE '%@staff.example'
  AND lower(email) NOT IN ('tester1@example.org', 'tester2@example.org')
  AND (car_type = 'THIRD_PARTY'
       OR stock_id IN (SELECT stock_id FROM stock_origin WHERE rental_recent))
