-- uses: unique_bookings
SELECT metric, if(is_total, 'all', dealer) AS dealer, is_total,
       count(*) AS n,
       avg(days) AS mean_days,
       quantile_cont(days, 0.25) AS p25,
       quantile_cont(days, 0.5) AS p50,
       quantile_cont(days, 0.75) AS p75,
       max(days)::INTEGER AS max_days
FROM (
    SELECT dealer, unnest(['delivery', 'cancellation', 'ending']) AS metric,
           unnest([delivered_on, cancelled_on, ended_on]) - booked_on AS days
    FROM unique_bookings
    WHERE bucket = 'core'
), (VALUES (false), (true)) levels (is_total)
WHERE days >= 0
GROUP BY 1, 2, 3
