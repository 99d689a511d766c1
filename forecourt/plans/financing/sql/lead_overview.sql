-- uses: lead_funnel, commission_status, vehicle_file_status, assistant_events, channel_messages
-- uses: agency_onboarding
SELECT f.lead_id, f.agency_name, f.stage,
       (SELECT count(*) FROM commission_status c WHERE c.vin = f.vin) AS commission_rows,
       (SELECT arg_max(status, row_id) FROM commission_status c WHERE c.vin = f.vin)
           AS commission_state,
       (SELECT file_state FROM vehicle_file_status v WHERE v.asset_id = l.asset_id) AS file_state,
       (SELECT count(*) FROM assistant_events e WHERE e.lead_id = f.lead_id) AS assistant_count,
       (SELECT count(*) FROM channel_messages m WHERE m.user_id = l.user_id) AS message_count,
       (SELECT trained_at FROM agency_onboarding a
        WHERE a.agency_id = f.agency_id AND a.agency_id <> 'nan') AS agency_trained_at
FROM lead_funnel f
JOIN leads l ON l.lead_id = f.lead_id
