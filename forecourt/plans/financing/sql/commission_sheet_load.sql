WITH texts AS (
    SELECT *, [financed_amount, commission_amount] AS amount_cells,
           [contract_date, disbursed_date, loaded_date, released_date, requested_date,
            received_date, paid_date] AS date_cells
    FROM commissions
), parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(trim(cell, ' '), '-?\d+(\.\d+)?')
                 THEN try_cast(trim(cell, ' ') AS DECIMAL(20, 2)) END
            FOR cell IN amount_cells] AS amounts,
           [CASE WHEN NOT regexp_matches(cell, '^(\d+/\d+/)?0000') THEN coalesce(
                try_strptime(regexp_extract(cell, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d'),
                try_strptime(regexp_extract(cell, '^\d{1,2}/\d{1,2}/\d{4}'), '%d/%m/%Y')
            )::DATE END FOR cell IN date_cells] AS dates
    FROM texts
)
SELECT row_id, sheet, vin, amounts[1] AS financed_amount, amounts[2] AS commission_amount,
       dates[1] AS contract_on, dates[2] AS disbursed_on, dates[3] AS loaded_on,
       dates[4] AS released_on, dates[5] AS requested_on, dates[6] AS received_on,
       dates[7] AS paid_on,
       nullif(file_status, 'nan') AS file_status, nullif(file_substatus, 'nan') AS file_substatus,
       (len([cell FOR cell IN amount_cells || date_cells
             IF trim(cell, ' ') <> '' AND cell <> 'nan'])
        - list_count(amounts) - list_count(dates))::INTEGER AS bad_fields
FROM parsed
