-- uses: history_entries
WITH first_transfers AS (
    SELECT opportunity_id, t.hub,
           (t.activity_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/Mexico_City')::DATE AS day
    FROM (
        SELECT opportunity_id, unnest(transfers) AS t, generate_subscripts(transfers, 1) AS place
        FROM opportunities
    )
    WHERE coalesce(t.is_deleted, 'false') = 'false' AND t.status = 'Complete' AND t.country = '484'
    QUALIFY row_number() OVER (
        PARTITION BY opportunity_id ORDER BY t.activity_at NULLS LAST, place
    ) = 1
), last_entries AS (
    SELECT *
    FROM history_entries
    QUALIFY row_number() OVER (
        PARTITION BY opportunity_id
        ORDER BY coalesce(completed_on, delivered_on) DESC NULLS LAST, entry_no DESC
    ) = 1
), closings AS (
    SELECT opportunity_id, close_date,
           coalesce(stage ILIKE '%closed won%' OR stage ILIKE '%cerrada ganada%', false) AS won
    FROM opportunities
)
SELECT opportunity_id, won,
       coalesce(t.day, e.completed_on, e.delivered_on, CASE WHEN won THEN o.close_date END)
           AS delivered_on,
       CASE WHEN t.day IS NOT NULL THEN 'transfer'
            WHEN e.completed_on IS NOT NULL THEN 'completed'
            WHEN e.delivered_on IS NOT NULL THEN 'delivered'
            WHEN won AND o.close_date IS NOT NULL THEN 'closed' END AS delivery_source,
       t.hub, e.cancelled_on, e.returned_on
FROM closings o
LEFT JOIN first_transfers t USING (opportunity_id)
LEFT JOIN last_entries e USING (opportunity_id)
