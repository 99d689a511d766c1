-- uses: listing_aging
SELECT date_trunc('month', day)::DATE AS month_start,
       coalesce(dealer_name, 'unknown') AS dealer,
       count(*) FILTER (step = 1) AS loaded,
       count(DISTINCT stock_id) FILTER (step = 2) AS first_published,
       count(DISTINCT stock_id) FILTER (step = 3) AS unpublished,
       count(*) FILTER (step = 4) AS sold,
       avg(aging_days) FILTER (step = 1) AS avg_aging_days,
       count(*) FILTER (step = 1 AND alert) AS alerts
FROM (
    SELECT *, unnest([1, 2, 3, 4]) AS step,
           unnest([loaded_on, first_available_on, unpublished_on, sold_on]) AS day
    FROM listing_aging
)
WHERE day IS NOT NULL
GROUP BY 1, 2
