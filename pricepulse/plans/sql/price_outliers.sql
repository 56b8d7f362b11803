-- with: _flat_catalog
-- Matched products more than three population deviations from their landing
-- and category mean, in groups of at least five.
, scored AS (
    SELECT *, count(*) OVER g AS n,
           (CAST(price AS DOUBLE) - avg(CAST(price AS DOUBLE)) OVER g) / stddev_pop(CAST(price AS DOUBLE)) OVER g AS z,
           stddev_pop(CAST(price AS DOUBLE)) OVER g AS sd
    FROM matched
    WINDOW g AS (PARTITION BY run_id, landed_at, category)
)
SELECT run_id, landed_at, position, product_id, category, price, z
FROM scored
WHERE n >= 5 AND sd > 0 AND abs(z) > 3
