-- The leads of the funnel with their corrected agency, and their contract if it is in force.
SELECT l.* REPLACE (
           coalesce(filed.correct_id, l.agency_id) AS agency_id,
           CASE WHEN l.contract_id IS NOT NULL AND l.lead_status IS DISTINCT FROM 'CANCELLED'
                THEN l.contract END AS contract
       ),
       a.agency_name, a.account_manager, coalesce(a.priority, 'none') AS priority
FROM leads l
LEFT JOIN agencies filed ON filed.agency_id = l.agency_id
LEFT JOIN agencies a ON a.agency_id = coalesce(filed.correct_id, l.agency_id)
WHERE l.project IN ('PARTNERS', 'FLEET', 'MARKETPLACE')
   OR l.asset_id IN ('700000001', '700000002')
   OR (a.always_included AND l.project <> 'BROKER')
