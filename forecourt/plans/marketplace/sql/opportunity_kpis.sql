-- uses: opportunity_interests
SELECT month_start, count(*) AS interest_count, count(DISTINCT opportunity_id) AS opportunity_count,
       opportunity_count / day(last_day(month_start)) AS opportunities_per_day
FROM (
    SELECT DISTINCT date_trunc('month', created_on)::DATE AS month_start, opportunity_id, stock_id
    FROM opportunity_interests
)
GROUP BY month_start
