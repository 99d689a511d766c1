-- uses: daily_inventory, latest_guide_prices
SELECT date_trunc('month', inventory_date)::DATE AS month_start,
       count(DISTINCT stock_id) AS cars,
       avg(published_price) AS avg_price,
       avg(market_price) AS avg_market_price,
       avg(100 * published_price::DOUBLE / nullif(market_price, 0)) AS market_index,
       avg(100 * published_price::DOUBLE / (guide_price * (1 - km_factor))) AS guide_km_index
FROM (
    SELECT *,
           CASE WHEN km IS NOT NULL AND model_year IS NOT NULL THEN
               least(greatest(0.05 * (km - 15000 * greatest(2026 - model_year, 0)) / 20000, 0),
                     0.12)
           END AS km_factor
    FROM daily_inventory
    LEFT JOIN latest_guide_prices USING (sku)
    WHERE business_unit = 'third_party'
)
GROUP BY 1
