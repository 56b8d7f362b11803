-- The ten categories with most products per date, from each key's newest history row.
WITH newest AS (
    SELECT * FROM price_history
    QUALIFY row_number() OVER (PARTITION BY metric_date, category
                               ORDER BY inserted_at DESC, history_id DESC) = 1
),
ranked AS (
    SELECT metric_date, category, product_count, avg_price,
           row_number() OVER (PARTITION BY metric_date ORDER BY product_count DESC, category ASC) AS rank
    FROM newest
)
SELECT metric_date, CAST(rank AS INTEGER) AS rank, category, product_count, avg_price
FROM ranked WHERE rank <= 10
