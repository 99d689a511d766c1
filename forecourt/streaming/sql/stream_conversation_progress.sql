-- uses: assistant_events
SELECT lead_id, count(*) AS event_count, min(created_at) AS first_event_at,
       max(created_at) AS last_event_at, max(step) AS furthest_step,
       first(created_at ORDER BY step DESC, created_at) AS reached_at
FROM (
    SELECT *,
           coalesce(list_position(
               ['message_sent', 'conversation_started', 'simulation_generated',
                'simulation_selected', 'handoff_started', 'handoff_completed'],
               event_name), 0) AS step
    FROM assistant_events
)
GROUP BY lead_id
