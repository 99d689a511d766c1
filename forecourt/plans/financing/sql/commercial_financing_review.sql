-- uses: lead_funnel, lead_milestones, open_approvals, restarted_leads
WITH labelled AS (
    SELECT f.*, m.decided_at, a.state, r.lead_id IS NOT NULL AS came_again,
           f.origin_date BETWEEN first_day AND last_day AS new,
           m.decided_at::DATE BETWEEN first_day AND last_day AS decided,
           f.signed_on BETWEEN first_day AND last_day AS signed,
           unnest(['project', 'account_manager', 'agency_id', 'tier', 'total']) AS dimension,
           unnest([f.project, f.account_manager, f.agency_id, f.tier, 'all']) AS value
    FROM lead_funnel f
    JOIN lead_milestones m ON m.lead_id = f.lead_id
    LEFT JOIN open_approvals a ON a.lead_id = f.lead_id
    LEFT JOIN restarted_leads r ON r.lead_id = f.lead_id,
    (VALUES (DATE '2026-01-13', DATE '2026-04-12')) period (first_day, last_day)
    WHERE f.agency_name IS DISTINCT FROM 'TEST AGENCY'
), counts AS (
    SELECT basis, dimension, coalesce(value, 'unknown') AS label,
           count(*) FILTER (new) AS received,
           count(*) FILTER (new AND l.consulted) AS consulted,
           count(*) FILTER (new AND l.preapproved) AS preapproved,
           count(*) FILTER (new AND (l.approved OR rejected)) AS handoffs,
           count(*) FILTER (
               l.approved AND if(basis = 'cohort', new AND decided_at::DATE >= origin_date, decided)
           ) AS approved,
           count(signed_on) FILTER (if(basis = 'cohort', new, signed)) AS contracts,
           count(*) FILTER (state = 'expired' AND if(basis = 'cohort', new, decided)) AS expired,
           count(*) FILTER (state = 'in_flight' AND if(basis = 'cohort', new, decided))
               AS in_flight,
           count(*) FILTER (new AND came_again) AS restarted
    FROM labelled l, (VALUES ('cohort'), ('event')) bases (basis)
    GROUP BY 1, 2, 3
)
SELECT *, contracts / nullif(contracts + expired, 0) AS ratio
FROM counts
WHERE received + approved + contracts + expired + in_flight > 0
