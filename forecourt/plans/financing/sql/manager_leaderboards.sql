-- uses: lead_funnel
WITH counted AS (
    SELECT f.*, l.finance_manager
    FROM lead_funnel f JOIN leads l USING (lead_id)
    WHERE agency_name IS DISTINCT FROM 'TEST AGENCY'
), points (board, day, manager) AS (
    SELECT 'account', signed_on, account_manager FROM counted
    UNION ALL SELECT 'finance', origin_date, finance_manager FROM counted WHERE approved OR rejected
)
SELECT *, (rank() OVER (PARTITION BY board, month_start ORDER BY score DESC))::INTEGER AS place
FROM (
    SELECT board, date_trunc('month', day)::DATE AS month_start, manager, count(*) AS score
    FROM points
    WHERE day IS NOT NULL AND manager IS NOT NULL
    GROUP BY 1, 2, 3
)
