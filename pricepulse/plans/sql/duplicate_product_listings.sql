-- Products listed at two or more positions of one landing.
WITH p AS (SELECT DISTINCT run_id, landed_at, position, product_id, price_raw FROM feed_products)
SELECT run_id, landed_at, product_id, count(*) AS listings, list_sort(list(position)) AS positions,
       count(DISTINCT coalesce(price_raw, chr(0))) = 1 AS same_price
FROM p WHERE product_id IS NOT NULL
GROUP BY run_id, landed_at, product_id HAVING count(*) >= 2
