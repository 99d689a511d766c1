-- uses: funnel_leads, lead_milestones
SELECT lead_id, origin_date, project, agency_id, agency_name, account_manager, priority,
       client_name, consulted, preapproved, approved, rejected, vin, car, signed_on,
       CASE WHEN lead_status = 'CANCELLED' THEN 'closed'
            WHEN disbursed_on IS NOT NULL THEN 'disbursed'
            WHEN last_signed_on IS NOT NULL THEN 'awaiting_disbursement'
            WHEN down_payment_on IS NOT NULL THEN 'awaiting_contract'
            WHEN approved THEN 'awaiting_down_payment'
            WHEN rejected THEN 'rejected'
            WHEN preapproved THEN 'awaiting_documents'
            WHEN NOT consulted THEN 'awaiting_check'
            ELSE 'failed_check' END AS stage,
       CASE WHEN lead_status = 'CANCELLED' AND approved THEN 'closed'
            WHEN disbursed_on IS NOT NULL THEN
                CASE WHEN contract.gps_on IS NOT NULL AND contract.second_key_on IS NOT NULL
                          AND contract.signoff_on IS NOT NULL THEN 'complete'
                     WHEN coalesce(contract.inspected_on, id_checked_on) IS NULL
                         THEN 'awaiting_inspection'
                     WHEN contract.second_key_on IS NULL THEN 'awaiting_second_key'
                     WHEN contract.gps_on IS NULL THEN 'awaiting_gps'
                     ELSE 'awaiting_signoff' END
            WHEN last_signed_on IS NOT NULL THEN 'awaiting_disbursement'
            WHEN approved AND lead_status = 'INCOMPLETE_DOCUMENT' THEN 'conditioned'
            WHEN approved AND lead_status IS NULL THEN 'restarted'
            WHEN decided_at > down_payment_on::TIMESTAMP THEN 'restarted'
            WHEN down_payment_on IS NOT NULL THEN 'awaiting_signature'
            WHEN approved THEN 'awaiting_down_payment' END AS formalization_stage,
       CASE WHEN regexp_full_match(profile, '(?s).+R') THEN 'rejected'
            WHEN regexp_full_match(profile, '(?s)A.*X') THEN 'tier_x'
            WHEN regexp_matches(profile, '^[A-F]') THEN 'tier_' || lower(profile[1])
            WHEN regexp_full_match(profile, '(?s).+A') THEN 'tier_a'
            ELSE profile END AS tier
FROM lead_milestones
JOIN (
    SELECT lead_id, agency_name, account_manager, priority, contract, id_checked_on
    FROM funnel_leads
) USING (lead_id)
