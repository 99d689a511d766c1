-- uses: opportunity_interests
SELECT opportunity_id, a.stock_id, a.event_id, a.status, a.hub,
       a.created_at::DATE AS created_on, a.activity_at::DATE AS activity_on
FROM (
    SELECT opportunity_id, unnest(appointments) AS a, generate_subscripts(appointments, 1) AS place
    FROM opportunities
) o
WHERE coalesce(a.is_deleted, 'false') = 'false' AND a.record_type = 'AppointmentInHUB'
  AND a.event_type ILIKE 'cita auto%' AND a.status IN ('Scheduled', 'ConfirmedAppointment')
  AND EXISTS (FROM opportunity_interests i
              WHERE i.opportunity_id = o.opportunity_id AND i.stock_id = o.a.stock_id)
QUALIFY row_number() OVER (
    PARTITION BY opportunity_id, a.stock_id
    ORDER BY a.status = 'Scheduled', a.activity_at DESC NULLS LAST, a.created_at DESC NULLS LAST,
             a.event_id DESC NULLS LAST, place DESC
) = 1
