-- The lines of the packaged file of manual returns.
SELECT *
FROM (
    VALUES ('10000000001', 'buyer1@example.com', DATE '2026-01-27'),
           ('10000000002', 'buyer2@example.com', DATE '2026-02-03'),
           ('10000000003', 'other@example.com', DATE '2026-03-09')
) lines (stock_id, email, returned_on)
