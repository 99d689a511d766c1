SELECT DISTINCT record_id, lead_id, status AS event_name, detail, created_at
FROM finance_log
JOIN leads USING (lead_id)
WHERE record_kind = 'assistant' AND project = 'PARTNERS' AND profile IS NOT NULL
