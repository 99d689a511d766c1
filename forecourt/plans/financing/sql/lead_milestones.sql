-- uses: funnel_leads
SELECT lead_id, origin_date, agency_id, project, profile, lead_status, decided_at,
       first_name || ' ' || last_name AS client_name,
       profile IS NOT NULL AS consulted,
       coalesce(profile NOT LIKE '%R', false) AS preapproved,
       coalesce('APPROVED' IN (first_decision, lead_status), false) AS approved,
       'REJECTED' IN (first_decision, lead_status) AS rejected,
       contract.vin,
       contract.make || '-' || contract.model || '-' || contract.model_year AS car,
       contract.down_payment_on, contract.first_signed_on AS signed_on, contract.last_signed_on,
       contract.disbursed_on
FROM funnel_leads
