-- uses: cohort_sell_through_breakdown
SELECT *
FROM cohort_sell_through_breakdown
WHERE dimension IN ('category', 'dealer', 'hub_type', 'payment')
