-- Every entry of the booking history, beside the state of its opportunity.
SELECT opportunity_id, country, record_type, stage, status, close_date,
       entry_no::INTEGER AS entry_no, entry.*,
       CASE WHEN isfinite(entry.stock) THEN trunc(entry.stock)::HUGEINT::VARCHAR END AS stock_id
FROM (
    SELECT *, unnest(history) AS entry, generate_subscripts(history, 1) AS entry_no
    FROM opportunities
)
