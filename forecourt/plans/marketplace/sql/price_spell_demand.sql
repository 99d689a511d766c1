-- uses: price_log_published, price_log_reserved, opportunities_per_stock_day, booking_master
WITH daily_prices AS (
    SELECT stock_id, changed_on AS from_on, arg_max(price, step_no) AS price
    FROM (FROM price_log_published UNION ALL FROM price_log_reserved)
    WHERE changed_on IS NOT NULL
    GROUP BY 1, 2
), changes AS (
    FROM daily_prices
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY stock_id ORDER BY from_on)
), spells AS (
    SELECT stock_id, from_on, lead(from_on) OVER w - 1 AS to_on, price,
           (100 * (price - lag(price) OVER w))::DOUBLE / nullif(lag(price) OVER w, 0) AS change_pct
    FROM changes
    WINDOW w AS (PARTITION BY stock_id ORDER BY from_on)
), facts AS (
    SELECT DISTINCT stock_id, inventory_date AS day, view_count, flag_published
    FROM inventory_days WHERE country = 'MX'
    UNION ALL BY NAME
    SELECT stock_id, created_on AS day, opportunity_count FROM opportunities_per_stock_day
    UNION ALL BY NAME SELECT stock_id, booked_on AS day, reservation_id FROM booking_master
)
SELECT s.*,
       coalesce(sum(view_count), 0)::BIGINT AS total_views,
       count(*) FILTER (flag_published = 1) AS published_days,
       total_views / nullif(published_days, 0) AS views_per_published_day,
       coalesce(sum(f.opportunity_count), 0)::BIGINT AS opportunity_count,
       count(reservation_id) AS gross_bookings
FROM spells s
LEFT JOIN facts f
    ON f.stock_id = s.stock_id AND day BETWEEN from_on AND coalesce(to_on, DATE 'infinity')
GROUP BY s.stock_id, from_on, to_on, price, change_pct
