-- uses: assistant_events, channel_messages
SELECT date_trunc('month', origin_date)::DATE AS month_start,
       count(DISTINCT lead_id) AS lead_count,
       count(DISTINCT lead_id) FILTER (channel_status IN ('sent', 'delivered', 'read')) AS messaged,
       count(DISTINCT lead_id) FILTER (
           event_name = 'conversation_started'
           OR (CASE WHEN json_valid(detail) THEN detail END ->> 'has_answered')
              IN ('true', 'TRUE', '1')
       ) AS answered,
       count(DISTINCT lead_id) FILTER (event_name = 'simulation_generated') AS simulation_generated,
       count(DISTINCT lead_id) FILTER (event_name = 'simulation_selected') AS simulation_selected,
       count(DISTINCT lead_id) FILTER (event_name = 'handoff_started') AS handoff_started,
       count(DISTINCT lead_id) FILTER (event_name = 'handoff_completed') AS handoff_completed,
       count(DISTINCT lead_id) FILTER (
           first_decision IN ('APPROVED', 'REJECTED') OR lead_status IN ('APPROVED', 'REJECTED')
       ) AS decided
FROM leads
LEFT JOIN assistant_events USING (lead_id)
LEFT JOIN (SELECT DISTINCT user_id, channel_status FROM channel_messages) USING (user_id)
WHERE project = 'PARTNERS' AND profile IS NOT NULL AND origin_date IS NOT NULL
GROUP BY 1
