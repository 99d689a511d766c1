SELECT sku, make, model, model_year, trim_name,
       CASE WHEN is_valid THEN g.guide_price END AS guide_price,
       CASE WHEN is_valid THEN g.guide_buy_price END AS guide_buy_price,
       CASE WHEN is_valid THEN created_on END AS priced_on
FROM (SELECT *, coalesce(guide_price > 10000, false) AS is_valid FROM guide_prices) g
WHERE sku IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sku
    ORDER BY is_valid DESC, created_on DESC NULLS LAST, g.guide_price DESC NULLS LAST,
             g.guide_buy_price DESC NULLS LAST, model_year DESC NULLS LAST, make DESC NULLS LAST,
             model DESC NULLS LAST, trim_name DESC NULLS LAST
) = 1
