WITH texts AS (
    SELECT *,
           [t.opened, t.data_start, t.data_end, t.compliance_end, t.vendor_start, t.vendor_end,
            t.legal_start, t.contract_generated, t.contract_signed, t.legal_end, t.training_start,
            t.training_end] AS cells
    FROM (
        SELECT agency_id AS filed_under, correct_id, unnest(tickets) AS t,
               generate_subscripts(tickets, 1) AS ticket_no
        FROM agencies
    )
), timed AS (
    SELECT *,
           [CASE WHEN cell LIKE '%/0000%' THEN NULL
                 WHEN regexp_full_match(cell, '\d{1,2}/\d{1,2}/\d{4}') THEN cell || ' 0:00:00'
                 WHEN regexp_full_match(cell, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d\d:\d\d') THEN cell
            END FOR cell IN cells] AS full_texts
    FROM texts
), both_ways AS (
    SELECT *,
           [try_strptime(cell, '%m/%d/%Y %H:%M:%S') FOR cell IN full_texts] AS month_first,
           [try_strptime(cell, '%d/%m/%Y %H:%M:%S') FOR cell IN full_texts] AS day_first
    FROM timed
), parsed AS (
    SELECT *, [if(n IN (1, 4, 8, 9), month_first[n], day_first[n]) FOR n IN range(1, 13)] AS moments
    FROM both_ways
)
SELECT filed_under, ticket_no::INTEGER AS ticket_no, coalesce(correct_id, filed_under) AS agency_id,
       t.issue_key, t.status, t.training_status,
       moments[1] AS opened, moments[2] AS data_start, moments[3] AS data_end,
       moments[4] AS compliance_end, moments[5] AS vendor_start, moments[6] AS vendor_end,
       moments[7] AS legal_start, moments[8] AS contract_generated, moments[9] AS contract_signed,
       moments[10] AS legal_end, moments[11] AS training_start, moments[12] AS training_end,
       len([n FOR n IN range(1, 13)
            IF moments[n] IS NULL AND trim(cells[n], ' ') <> '' AND cells[n] <> 'nan'])::INTEGER
           AS bad_fields
FROM parsed
