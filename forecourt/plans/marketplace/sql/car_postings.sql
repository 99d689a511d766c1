-- The marketplace's distinct ledger lines, with the stock that the item name gives, if any.
SELECT DISTINCT *,
       CASE WHEN starts_with(item_name, 'AUTO ')
            THEN nullif(split_part(item_name, ' ', 2), '') END AS stock_id
FROM ledger_entries
WHERE subsidiary = 'MX MAIN'
