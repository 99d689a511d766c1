-- uses: lead_funnel
SELECT coalesce(project, 'unknown') AS project, formalization_stage AS stage,
       count(*) AS lead_count, min(origin_date) AS oldest_origin
FROM lead_funnel
WHERE formalization_stage IS NOT NULL
GROUP BY 1, 2
