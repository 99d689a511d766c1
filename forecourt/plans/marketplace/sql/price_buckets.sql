-- uses: price_index_snapshot
SELECT dimension,
       if(value IS NULL, 0, 1 + len([cut FOR cut IN cuts IF value >= cut]))::INTEGER AS bucket_no,
       count(*) AS cars,
       100 * count(*) / (SELECT count(*) FROM price_index_snapshot) AS share_pct
FROM (
    SELECT 'ticket' AS dimension, price::DOUBLE AS value,
           [200000, 350000, 500000, 700000, 1000000] AS cuts
    FROM price_index_snapshot
    UNION ALL
    SELECT 'market_index', market_index, [90, 95, 100, 105, 110] FROM price_index_snapshot
)
GROUP BY 1, 2
