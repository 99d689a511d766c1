-- uses: ticket_dates, agency_activity
WITH admitted AS (
    SELECT *
    FROM ticket_dates
    QUALIFY agency_id = 'nan' OR row_number() OVER (
        PARTITION BY agency_id
        ORDER BY opened DESC NULLS LAST, issue_key NULLS LAST, filed_under, ticket_no
    ) = 1
    UNION ALL BY NAME
    SELECT agency_id, agency_id AS filed_under, 0 AS ticket_no, 'no_ticket' AS issue_key,
           'completed_without_ticket' AS status, TIMESTAMP '2025-03-03' AS opened,
           opened AS data_end, opened AS compliance_end, opened AS vendor_end, opened AS legal_end,
           opened AS training_end
    FROM agencies
    WHERE ticket_waived AND agency_id NOT IN (SELECT agency_id FROM ticket_dates)
)
SELECT filed_under, ticket_no, agency_id, agency_name, issue_key, status, training_status,
       opened, data_start, data_end, compliance_end, vendor_start, vendor_end, legal_start,
       contract_generated, contract_signed, legal_end, training_start, training_end,
       CASE training_status WHEN 'TRAINING COMPLETED' THEN coalesce(training_end, training_start)
       END AS trained_at,
       first_lead_on, last_lead_on,
       coalesce(leads_30d, 0) AS leads_30d, coalesce(contracts_30d, 0) AS contracts_30d,
       coalesce(inactive, true) AS inactive, coalesce(churned, true) AS churned
FROM admitted
LEFT JOIN agencies USING (agency_id)
LEFT JOIN agency_activity USING (agency_id)
