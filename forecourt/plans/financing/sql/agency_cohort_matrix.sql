-- uses: agency_onboarding, lead_milestones
SELECT training_month, date_trunc('month', signed_on)::DATE AS contract_month,
       date_diff('month', training_month, signed_on)::INTEGER AS months_later, cohort_size,
       count(DISTINCT agency_id) AS active_agencies, count(*) AS contracts
FROM (
    SELECT agency_id, date_trunc('month', trained_at)::DATE AS training_month,
           count(*) OVER (PARTITION BY date_trunc('month', trained_at)) AS cohort_size
    FROM agency_onboarding
    WHERE trained_at IS NOT NULL AND agency_id <> 'nan'
)
JOIN lead_milestones USING (agency_id)
WHERE signed_on IS NOT NULL
GROUP BY 1, 2, 3, 4
