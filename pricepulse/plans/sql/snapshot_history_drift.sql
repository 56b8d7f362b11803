-- Snapshot rows without history or differing from the newest history row, and
-- history keys missing from the snapshot.
WITH newest AS (
    SELECT * FROM price_history
    QUALIFY row_number() OVER (PARTITION BY metric_date, category
                               ORDER BY inserted_at DESC, history_id DESC) = 1
)
SELECT s.metric_date, s.category,
       CASE WHEN h.history_id IS NULL THEN 'missing_history' ELSE 'differs' END AS status,
       s.avg_price AS snapshot_avg_price, h.avg_price AS history_avg_price,
       s.run_id AS snapshot_run_id, h.run_id AS history_run_id
FROM price_snapshot s
LEFT JOIN newest h ON s.metric_date = h.metric_date AND s.category = h.category
WHERE h.history_id IS NULL
   OR s.avg_price IS DISTINCT FROM h.avg_price OR s.min_price IS DISTINCT FROM h.min_price
   OR s.max_price IS DISTINCT FROM h.max_price OR s.product_count IS DISTINCT FROM h.product_count
   OR s.run_id IS DISTINCT FROM h.run_id
UNION ALL
SELECT h.metric_date, h.category, 'missing_snapshot', NULL, h.avg_price, NULL, h.run_id
FROM newest h
WHERE NOT EXISTS (SELECT 1 FROM price_snapshot s
                  WHERE s.metric_date = h.metric_date AND s.category = h.category)
