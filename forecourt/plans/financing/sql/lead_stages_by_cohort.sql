-- uses: lead_milestones
SELECT date_trunc('month', origin_date)::DATE AS month_start,
       coalesce(project, 'unknown') AS project,
       count(*) AS received,
       count(*) FILTER (m.consulted) AS consulted,
       count(*) FILTER (m.preapproved) AS preapproved,
       count(*) FILTER (m.approved OR m.rejected) AS handoffs,
       count(*) FILTER (m.approved AND decided_at >= origin_date::TIMESTAMP) AS approved,
       count(signed_on) AS contracts
FROM lead_milestones m
WHERE origin_date IS NOT NULL
GROUP BY 1, 2
