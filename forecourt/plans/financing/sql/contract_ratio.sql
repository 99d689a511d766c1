-- uses: lead_milestones, open_approvals
SELECT coalesce(m.agency_id, 'unknown') AS agency_id,
       count(signed_on) AS contracts,
       count(*) FILTER (state = 'expired') AS expired,
       count(*) FILTER (state = 'in_flight') AS in_flight,
       contracts / nullif(contracts + expired, 0) AS ratio
FROM lead_milestones m
LEFT JOIN open_approvals USING (lead_id)
GROUP BY 1
HAVING contracts + expired + in_flight > 0
