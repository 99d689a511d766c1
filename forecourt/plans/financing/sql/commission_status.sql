-- uses: commission_sheet_load
WITH earning AS (
    SELECT * FROM commissions WHERE project IN ('PARTNERS', 'MARKETPLACE')
), latest_files AS (
    SELECT *
    FROM commission_sheet_load
    WHERE sheet = 'files'
    QUALIFY row_number() OVER (
        PARTITION BY vin ORDER BY released_on DESC NULLS LAST, row_id DESC
    ) = 1
)
SELECT c.row_id, c.sheet, c.vin, c.asset_id, c.project, t.financed_amount, t.commission_amount,
       t.contract_on, t.disbursed_on, t.loaded_on, f.released_on, t.requested_on, t.received_on,
       CASE c.sheet WHEN 'history' THEN t.paid_on END AS paid_on, f.file_status, f.file_substatus,
       CASE WHEN c.sheet = 'history' AND c.paid IN ('Pagada', 'Si') THEN 'paid'
            WHEN c.invoice_received IN ('Recibida', 'Si') THEN 'awaiting_payment'
            WHEN c.invoice_requested IN ('Solicitada', 'Si') THEN 'awaiting_invoice'
            WHEN c.sheet = 'history' OR c.file_status = 'EXPEDIENTE LIBERADO'
                 OR f.released_on IS NOT NULL THEN 'awaiting_request'
            ELSE 'not_released' END AS status
FROM earning c
JOIN commission_sheet_load t ON t.row_id = c.row_id
LEFT JOIN latest_files f ON f.vin = c.vin
WHERE c.sheet = 'history'
   OR (c.sheet = 'active'
       AND NOT EXISTS (FROM earning h WHERE h.sheet = 'history' AND h.vin = c.vin))
