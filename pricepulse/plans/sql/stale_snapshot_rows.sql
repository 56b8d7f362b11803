-- Snapshot rows of a date whose category the date's latest publish did not cover.
-- A publish is its publish_id, or its run_id for rows without one.
WITH tagged AS (
    SELECT *, CASE WHEN publish_id IS NOT NULL THEN 'p:' || publish_id ELSE 'r:' || run_id END AS publish_key
    FROM price_history
),
latest AS (
    SELECT metric_date, publish_key AS latest_key, run_id AS latest_run_id
    FROM tagged
    QUALIFY row_number() OVER (PARTITION BY metric_date ORDER BY inserted_at DESC, history_id DESC) = 1
)
SELECT s.metric_date, s.category, s.run_id, l.latest_run_id, s.updated_at
FROM price_snapshot s
JOIN latest l ON s.metric_date = l.metric_date
WHERE NOT EXISTS (
    SELECT 1 FROM tagged t
    WHERE t.metric_date = s.metric_date AND t.category = s.category
      AND t.publish_key IS NOT DISTINCT FROM l.latest_key)
