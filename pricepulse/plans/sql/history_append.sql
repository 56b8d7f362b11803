-- with: _flat_catalog
-- History rows a publish at 2026-08-01 00:00:00 of all valid flattened landings
-- appends: ids continue after the largest stored id in the order landed_at,
-- run_id, category; the publish id hashes the publish token, kind, run and landing time.
, stamped AS (
    SELECT r.logical_date AS metric_date, m.*, s.endpoint AS source_endpoint
    FROM metrics m
    LEFT JOIN fetch_runs r ON r.run_id = m.run_id
    LEFT JOIN feed_sources s ON s.source_id = r.source_id
),
keyed AS (
    SELECT *, sha256(concat_ws('|', '20260801T000000000000', 'products', run_id,
                               epoch_us(landed_at)::VARCHAR)) AS publish_id
    FROM stamped
    WHERE metric_date IS NOT NULL
),
fresh AS (
    SELECT * FROM keyed
    WHERE publish_id NOT IN (SELECT publish_id FROM price_history WHERE publish_id IS NOT NULL)
)
SELECT (SELECT coalesce(max(history_id), 0) FROM price_history)
           + row_number() OVER (ORDER BY landed_at, run_id, category) AS history_id,
       metric_date, category, avg_price, min_price, max_price, product_count, run_id, source_endpoint,
       TIMESTAMP '2026-08-01 00:00:00' AS inserted_at, publish_id
FROM fresh
