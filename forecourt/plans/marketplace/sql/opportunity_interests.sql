-- uses: retail_opportunities, stock_origin
SELECT *
FROM (
    SELECT opportunity_id, interest_no::INTEGER AS interest_no, v.stock_id,
           o.created_at::DATE AS created_on, interest.created_at::DATE AS interest_on,
           (SELECT min(inventory_date) FROM inventory_days i
            WHERE i.stock_id = v.stock_id AND i.flag_published = 1 AND i.country = 'MX')
               AS first_published_on,
           stage, email
    FROM (
        SELECT *, unnest(interests) AS interest, generate_subscripts(interests, 1) AS interest_no
        FROM retail_opportunities
    ) o
    JOIN vehicles v ON v.vehicle_id = interest.vehicle_id
    WHERE interest.ext_id <> ''
      AND (lower(v.vehicle_type) = 'third_party'
           OR trim(v.stock_id, ' ') IN (SELECT stock_id FROM stock_origin WHERE from_rental))
)
WHERE first_published_on IS NULL OR interest_on >= first_published_on
