-- with: _flat_catalog
-- Matched products of valid landings per category and fixed price band.
SELECT category,
       CASE WHEN price < 10 THEN '0-10' WHEN price < 50 THEN '10-50' WHEN price < 100 THEN '50-100'
            WHEN price < 500 THEN '100-500' ELSE '500+' END AS band,
       count(*) AS products
FROM matched
GROUP BY ALL
