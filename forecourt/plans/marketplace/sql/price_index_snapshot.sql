-- Amounts are whole cents and mileage is hundredths of a km, so that every quotient is exact.
-- uses: current_listings
WITH in_cents AS (
    SELECT *,
           (price * 100)::HUGEINT AS cents,
           CASE WHEN km IS NOT NULL AND model_year IS NOT NULL THEN
               least(greatest(km - 15000 * greatest(2026 - model_year, 0), 0), 48000) * 100
           END::HUGEINT AS excess
    FROM current_listings
), quotients AS (
    SELECT *,
           [CASE WHEN q.whole <> 0 THEN sign(q.part) * sign(q.whole)
                     * ((20000 * abs(q.part) + abs(q.whole)) // (2 * abs(q.whole))) / 100 END
            FOR q IN [
                {part: cents, whole: (market_price * 100)::HUGEINT},
                {part: cents, whole: (guide_price * 100)::HUGEINT},
                {part: cents, whole: (guide_buy_price * 100)::HUGEINT},
                {part: cents * 40000000, whole: (guide_price * 100)::HUGEINT * (40000000 - excess)}
            ]] AS indexes
    FROM in_cents
)
SELECT listing_id, stock_id, dealer_name, price, excess / 40000000 AS km_factor,
       indexes[1] AS market_index, indexes[2] AS guide_index, indexes[3] AS buy_index,
       indexes[4] AS guide_km_index,
       CASE WHEN market_index > 108 THEN 'red' WHEN market_index > 103 THEN 'amber'
            WHEN market_index IS NOT NULL THEN 'green' END AS light
FROM quotients
