-- uses: commission_status
SELECT row_id, status,
       (disbursed_on - contract_on)::INTEGER AS disbursement_days,
       (loaded_on - disbursed_on)::INTEGER AS load_days,
       (released_on - loaded_on)::INTEGER AS release_days,
       (requested_on - released_on)::INTEGER AS request_days,
       (received_on - requested_on)::INTEGER AS invoice_days,
       (paid_on - requested_on)::INTEGER AS payment_days
FROM commission_status
