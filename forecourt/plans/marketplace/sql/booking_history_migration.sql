-- uses: history_entries
SELECT opportunity_id, entry_no, booking_id, stock_id, sha256(email) AS email_hash,
       coalesce(b2b = 1, false) AS is_b2b, payment AS payment_method, booked_on AS reserved_on,
       delivered_on, completed_on, cancelled_on, returned_on
FROM history_entries
