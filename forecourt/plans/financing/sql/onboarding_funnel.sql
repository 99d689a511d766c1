-- uses: agency_onboarding, onboarding_durations
SELECT date_trunc('month', opened)::DATE AS month_start, count(*) AS started,
       count(data_end) AS data_approved, count(compliance_end) AS compliance_approved,
       count(contract_generated) AS contracts_generated, count(contract_signed) AS contracts_signed,
       count(trained_at) AS trained, count(first_lead_on) AS with_lead,
       avg(total_days) AS avg_total_days
FROM agency_onboarding
JOIN onboarding_durations USING (filed_under, ticket_no)
WHERE opened IS NOT NULL
GROUP BY 1
