-- uses: agency_onboarding
SELECT filed_under, ticket_no, agency_id,
       date_diff('minute', data_start, data_end) / 1440 AS data_days,
       date_diff('minute', data_end, compliance_end) / 1440 AS compliance_days,
       date_diff('minute', vendor_start, vendor_end) / 1440 AS vendor_days,
       date_diff('minute', legal_start, legal_end) / 1440 AS legal_days,
       date_diff('minute', legal_start, contract_generated) / 1440 AS generated_days,
       date_diff('minute', legal_start, contract_signed) / 1440 AS signed_days,
       CASE WHEN training_status IS DISTINCT FROM 'TRAINING COMPLETED' THEN NULL
            WHEN training_end IS NULL THEN date_diff('minute', legal_end, training_start)
            ELSE date_diff('minute', training_start, training_end) END / 1440 AS training_days,
       date_diff('minute', opened, trained_at) / 1440 AS total_days,
       date_diff('minute', opened, first_lead_on::TIMESTAMP) / 1440 AS first_lead_days,
       date_diff('minute', trained_at, first_lead_on::TIMESTAMP) / 1440 AS trained_to_lead_days
FROM agency_onboarding
