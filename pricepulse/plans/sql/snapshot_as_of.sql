-- The snapshot implied by history rows inserted at or before 2026-06-15 00:00:00.
WITH counted AS (
    SELECT * FROM price_history WHERE inserted_at <= TIMESTAMP '2026-06-15 00:00:00'
),
newest AS (
    SELECT *, min(inserted_at) OVER (PARTITION BY metric_date, category) AS first_inserted_at
    FROM counted
    QUALIFY row_number() OVER (PARTITION BY metric_date, category
                               ORDER BY inserted_at DESC, history_id DESC) = 1
)
SELECT metric_date, category, avg_price, min_price, max_price, product_count, run_id, source_endpoint,
       inserted_at AS updated_at, first_inserted_at AS created_at
FROM newest
