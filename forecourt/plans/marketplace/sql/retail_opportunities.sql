-- The sales opportunities of private clients.
SELECT *
FROM opportunities
WHERE country = '484'
  AND record_type IN ('Venta', 'SalesAllies')
  AND (b2b IS NULL OR b2b = 'false')
  AND (email IS NULL
       OR NOT (lower(email) LIKE '%@staff.example'
               OR lower(email) IN ('tester1@example.org', 'tester2@example.org')))
