-- Keys published more than once: rows, distinct runs (null is one value), changed values.
SELECT metric_date, category,
       count(*) AS total,
       count(DISTINCT coalesce(run_id, chr(0) || 'null')) AS runs,
       count(DISTINCT (avg_price, min_price, max_price, product_count)) > 1 AS changed
FROM price_history
GROUP BY metric_date, category
HAVING count(*) > 1
