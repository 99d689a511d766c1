-- uses: lead_milestones, open_approvals
SELECT date_trunc('month', decided_at)::DATE AS month_start,
       count(signed_on) AS contracts,
       count(*) FILTER (state = 'expired') AS expired,
       count(*) FILTER (state = 'in_flight') AS in_flight,
       contracts / nullif(contracts + expired, 0) AS ratio
FROM lead_milestones
LEFT JOIN open_approvals USING (lead_id)
WHERE decided_at IS NOT NULL
GROUP BY 1
HAVING contracts + expired + in_flight > 0
