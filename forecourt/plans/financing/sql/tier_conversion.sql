-- uses: lead_funnel
SELECT tier, priority, count(*) AS lead_count, count(*) FILTER (approved) AS approved,
       count(signed_on) AS contracts, contracts / lead_count AS contract_share
FROM lead_funnel
WHERE consulted
GROUP BY 1, 2
