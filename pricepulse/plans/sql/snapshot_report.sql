-- Every stored snapshot row with the report's eight columns, newest date first.
SELECT metric_date, category, avg_price, min_price, max_price, product_count, run_id, updated_at
FROM price_snapshot
ORDER BY metric_date DESC, category ASC
