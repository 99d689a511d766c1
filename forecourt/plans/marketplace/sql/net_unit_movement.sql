-- uses: unique_bookings, car_postings
SELECT stock_id, date_trunc('month', greatest(transaction_date, delivery))::DATE AS month_start,
       count(*) FILTER (transaction_type = 'Invoice') AS invoices,
       count(*) FILTER (transaction_type = 'Credit Memo') AS credits,
       sign(invoices - credits)::INTEGER AS net_units,
       sum(coalesce(amount, 0))::DECIMAL(20, 2) AS net_amount
FROM car_postings
JOIN (SELECT stock_id, min(delivered_on) AS delivery FROM unique_bookings GROUP BY 1)
     USING (stock_id)
WHERE account_number = '401-001' AND transaction_type IN ('Invoice', 'Credit Memo')
  AND transaction_date IS NOT NULL AND delivery IS NOT NULL
GROUP BY 1, 2
