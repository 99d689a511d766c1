-- uses: lead_milestones
SELECT lead_id, agency_id, (DATE '2026-04-12' - decided_at::DATE)::INTEGER AS age_days,
       if(age_days >= 15, 'expired', 'in_flight') AS state
FROM lead_milestones
WHERE approved AND signed_on IS NULL AND decided_at IS NOT NULL
  AND (age_days >= 15 OR lead_status NOT IN ('CANCELLED', 'REJECTED'))
