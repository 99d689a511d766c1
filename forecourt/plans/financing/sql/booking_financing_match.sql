-- uses: booking_master, lead_milestones
SELECT b.reservation_id, b.vin, b.payment, count(m.lead_id) AS lead_count,
       first(m.lead_id ORDER BY m.signed_on, m.lead_id) FILTER (m.signed_on IS NOT NULL) AS lead_id,
       min(m.signed_on) AS signed_on,
       (b.payment = 'cash' AND count(m.signed_on) > 0) IS TRUE AS cash_with_contract
FROM booking_master b
LEFT JOIN lead_milestones m ON m.vin = b.vin AND m.vin <> ''
GROUP BY 1, 2, 3
