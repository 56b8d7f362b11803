-- with: _flat_catalog
-- Metric rows of valid landings with their run's date, source endpoint and the
-- publish time 2026-08-01 00:00:00.
SELECT r.logical_date AS metric_date, m.category, m.avg_price, m.min_price, m.max_price, m.product_count,
       m.run_id, s.endpoint AS source_endpoint, m.landed_at, TIMESTAMP '2026-08-01 00:00:00' AS stamped_at
FROM metrics m
LEFT JOIN fetch_runs r ON r.run_id = m.run_id
LEFT JOIN feed_sources s ON s.source_id = r.source_id
