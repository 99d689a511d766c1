-- uses: client_reservations, listing_facts, stock_origin, opportunity_outcomes
SELECT *
FROM (
    SELECT r.reservation_id, r.opportunity_id, r.stock_id, r.email, r.vin, r.booked_on, r.price,
           coalesce(lower(o.b2b) = 'true', false) AS b2b,
           CASE o.payment_code WHEN '141' THEN 'cash' WHEN '143' THEN 'financed' END AS payment,
           coalesce(x.won, false) AS won,
           x.delivered_on, x.hub, x.cancelled_on, x.returned_on,
           coalesce(s.typed, false) AS typed,
           EXISTS (FROM listing_facts l WHERE l.third_party AND l.vin = r.vin AND l.vin <> '')
               AS vin_listed,
           coalesce(s.bought, false) AS bought,
           coalesce(s.from_rental, false) AS from_rental,
           coalesce(s.from_lease, false) AS from_lease
    FROM client_reservations r
    LEFT JOIN opportunities o ON o.opportunity_id = r.opportunity_id
    LEFT JOIN opportunity_outcomes x ON x.opportunity_id = r.opportunity_id
    LEFT JOIN stock_origin s ON s.stock_id = r.stock_id
    WHERE r.created_at >= TIMESTAMP '2025-07-01'
)
WHERE typed OR vin_listed OR stock_id LIKE '100%'
