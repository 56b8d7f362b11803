-- One row per stored snapshot row and broken table rule.
WITH keyed AS (
    SELECT *, count(*) OVER (PARTITION BY metric_date, category) AS key_rows
    FROM price_snapshot
),
rules AS (
    SELECT metric_date, category, run_id, updated_at, 'null_value' AS rule FROM keyed
    WHERE metric_date IS NULL OR category IS NULL OR avg_price IS NULL OR min_price IS NULL
       OR max_price IS NULL OR product_count IS NULL OR source_endpoint IS NULL
       OR updated_at IS NULL OR created_at IS NULL
    UNION ALL SELECT metric_date, category, run_id, updated_at, 'category_too_long' FROM keyed
    WHERE length(category) > 120
    UNION ALL SELECT metric_date, category, run_id, updated_at, 'run_id_too_long' FROM keyed
    WHERE length(run_id) > 250
    UNION ALL SELECT metric_date, category, run_id, updated_at, 'money_out_of_range' FROM keyed
    WHERE abs(avg_price) >= 10000000000 OR abs(min_price) >= 10000000000 OR abs(max_price) >= 10000000000
    UNION ALL SELECT metric_date, category, run_id, updated_at, 'negative_count' FROM keyed
    WHERE product_count < 0
    UNION ALL SELECT metric_date, category, run_id, updated_at, 'price_order' FROM keyed
    WHERE NOT (min_price <= avg_price AND avg_price <= max_price)
    UNION ALL SELECT metric_date, category, run_id, updated_at, 'duplicate_key' FROM keyed
    WHERE metric_date IS NOT NULL AND category IS NOT NULL AND key_rows > 1
)
SELECT * FROM rules
