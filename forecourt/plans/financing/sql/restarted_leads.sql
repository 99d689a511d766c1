-- uses: lead_milestones
SELECT lead_id, agency_id, origin_date, decided_at::DATE AS decided_on,
       (origin_date - decided_on)::INTEGER AS gap_days, signed_on IS NOT NULL AS has_contract
FROM lead_milestones
WHERE approved AND date_trunc('month', decided_at) < date_trunc('month', origin_date)
