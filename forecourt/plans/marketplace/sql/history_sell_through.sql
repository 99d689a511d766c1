-- uses: booking_history_funnel, manual_returns, prior_client_pairs, stock_origin
WITH kept AS (
    SELECT h.*, lower(trim(h.email, ' ')) AS client,
           (SELECT arg_max(vin, vehicle_id) FROM vehicles v
            WHERE v.stock_id = h.stock_id AND vin <> '') AS vin,
           (country = '484' AND record_type IN ('Venta', 'SalesAllies')
            AND (stage ILIKE 'closed won%' OR stage ILIKE 'cerrada ganada%'
                 OR status ILIKE 'closed won%')) IS TRUE AS won
    FROM booking_history_funnel h
    JOIN opportunities USING (opportunity_id)
    QUALIFY row_number() OVER (
        PARTITION BY client, stock_id
        ORDER BY won DESC, booked_on DESC, opportunity_id DESC, entry_no DESC
    ) = 1
), flagged AS (
    SELECT *, vin IS NOT NULL AND booked_on = max(booked_on) OVER (PARTITION BY client, vin)
               AS effective
    FROM kept
)
SELECT date_trunc('month', day)::DATE AS month_start,
       count(*) FILTER (event = 'delivered') AS delivered,
       count(*) FILTER (event = 'returned') AS returned,
       count(*) FILTER (event = 'cancelled' AND effective) AS cancelled,
       count(*) FILTER (event = 'cancelled' AND identified AND NOT effective) AS technical,
       count(*) FILTER (event = 'cancelled' AND NOT identified) AS unidentified,
       delivered - returned AS net_delivered,
       round(1000 * delivered / nullif(delivered + cancelled, 0)) / 10 AS gross_rate,
       round(1000 * net_delivered / nullif(delivered + cancelled, 0)) / 10 AS net_rate
FROM (
    SELECT effective, vin IS NOT NULL AS identified,
           unnest(['delivered', 'returned', 'cancelled']) AS event,
           unnest([final_delivery, coalesce(m.returned_on, f.returned_on), final_cancel]) AS day
    FROM flagged f
    LEFT JOIN manual_returns m ON m.stock_id = f.stock_id AND m.email = f.client
    WHERE NOT EXISTS (FROM stock_origin o WHERE o.stock_id = f.stock_id AND bought)
       OR EXISTS (FROM prior_client_pairs p
                  WHERE p.vin = upper(trim(f.vin, ' ')) AND p.email = f.client)
)
WHERE day IS NOT NULL
GROUP BY 1
