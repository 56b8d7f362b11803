-- with: _flat_catalog
-- Price changes of each product between consecutive valid landings of its
-- source that list it; a product listed twice in a landing takes its first position.
, first_listing AS (
    SELECT r.source_id, x.run_id, x.landed_at, x.product_id, x.price
    FROM ruled x
    JOIN verdicts v ON v.run_id = x.run_id AND v.landed_at = x.landed_at AND v.error IS NULL
    JOIN fetch_runs r ON r.run_id = x.run_id
    WHERE x.product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY x.run_id, x.landed_at, x.product_id ORDER BY x.position) = 1
),
sequenced AS (
    SELECT *, lag(price) OVER (PARTITION BY source_id, product_id ORDER BY landed_at, run_id) AS old_price
    FROM first_listing
)
SELECT source_id, product_id, run_id, landed_at, old_price, price AS new_price,
       CASE WHEN old_price <> 0
            THEN CAST(price - old_price AS DOUBLE) / CAST(old_price AS DOUBLE) * 100 END AS change_pct
FROM sequenced
WHERE old_price IS NOT NULL AND old_price <> price
