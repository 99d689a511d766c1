-- uses: commission_status, lead_funnel
SELECT coalesce(l.agency_id, 'unknown') AS agency_id, status,
       count(*) AS line_count,
       count(*) FILTER (commission_amount IS NULL) AS unpriced,
       coalesce(sum(commission_amount), 0)::DECIMAL(30, 2) AS commission_total,
       coalesce(sum(financed_amount), 0)::DECIMAL(30, 2) AS financed_total,
       min(disbursed_on) AS oldest_disbursed_on
FROM commission_status
LEFT JOIN (
    SELECT vin, agency_id
    FROM lead_funnel
    QUALIFY row_number() OVER (
        PARTITION BY vin ORDER BY signed_on DESC NULLS LAST, lead_id DESC
    ) = 1
) l USING (vin)
GROUP BY 1, 2
