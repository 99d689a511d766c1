-- uses: lead_milestones
WITH steps (project, step, day) AS (
    SELECT project, 'received', origin_date FROM lead_milestones
    UNION ALL SELECT project, 'consulted', origin_date FROM lead_milestones WHERE consulted
    UNION ALL SELECT project, 'preapproved', origin_date FROM lead_milestones WHERE preapproved
    UNION ALL SELECT project, 'handoff', origin_date FROM lead_milestones WHERE approved OR rejected
    UNION ALL SELECT project, 'approved', decided_at::DATE FROM lead_milestones WHERE approved
    UNION ALL SELECT project, 'contract', signed_on FROM lead_milestones
)
SELECT date_trunc('month', day)::DATE AS month_start, coalesce(project, 'unknown') AS project,
       count(*) FILTER (step = 'received') AS received,
       count(*) FILTER (step = 'consulted') AS consulted,
       count(*) FILTER (step = 'preapproved') AS preapproved,
       count(*) FILTER (step = 'handoff') AS handoffs,
       count(*) FILTER (step = 'approved') AS approved,
       count(*) FILTER (step = 'contract') AS contracts
FROM steps
WHERE day IS NOT NULL
GROUP BY 1, 2
