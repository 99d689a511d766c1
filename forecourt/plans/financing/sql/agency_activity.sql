-- uses: lead_milestones
SELECT a.agency_id,
       min(origin_date) AS first_lead_on, max(origin_date) AS last_lead_on,
       min(lead_id) AS first_lead_id, max(lead_id) AS last_lead_id,
       min(signed_on) AS first_contract_on, max(signed_on) AS last_contract_on,
       count(*) FILTER (origin_date >= DATE '2026-03-13') AS leads_30d,
       count(*) FILTER (signed_on >= DATE '2026-03-13') AS contracts_30d,
       count(lead_id) = 0 OR coalesce(last_lead_on < DATE '2026-03-13', false) AS inactive,
       count(lead_id) = 0 OR coalesce(last_lead_on < DATE '2026-01-12', false) AS churned,
       leads_30d > 5 AS over_5_leads, leads_30d > 12 AS over_12_leads,
       contracts_30d > 0 AS has_contracts
FROM agencies a
LEFT JOIN lead_milestones m ON m.agency_id = a.agency_id AND m.project = 'PARTNERS'
WHERE a.correct_id IS NULL AND a.agency_id <> 'nan'
GROUP BY a.agency_id
