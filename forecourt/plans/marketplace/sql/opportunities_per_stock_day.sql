-- uses: retail_opportunities
SELECT v.stock_id, o.created_at::DATE AS created_on,
       count(DISTINCT opportunity_id) AS opportunity_count
FROM (SELECT *, unnest(interests) AS interest FROM retail_opportunities) o
JOIN vehicles v ON v.vehicle_id = interest.vehicle_id
WHERE o.created_at >= TIMESTAMP '2025-04-12'
  AND lower(v.vehicle_type) = 'third_party' AND v.stock_id <> ''
GROUP BY 1, 2
