SELECT DISTINCT record_id, user_id, status AS channel_status, created_at
FROM finance_log
JOIN leads USING (user_id)
WHERE record_kind = 'channel' AND created_at >= TIMESTAMP '2025-08-01'
  AND project = 'PARTNERS' AND profile IS NOT NULL
