-- Landings more than 24 hours after their run's trigger, with their rank in the run.
WITH landings AS (
    SELECT DISTINCT run_id, 'products' AS kind, landed_at FROM feed_products
    UNION SELECT DISTINCT run_id, 'payload', fetched_at FROM feed_payloads
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY landed_at, kind) AS landing_no FROM landings)
SELECT l.run_id, l.kind, l.landed_at,
       (epoch_us(l.landed_at) - epoch_us(r.triggered_at)) / 3.6e9 AS delay_hours,
       CAST(l.landing_no AS INTEGER) AS landing_no
FROM ranked l JOIN fetch_runs r USING (run_id)
WHERE (epoch_us(l.landed_at) - epoch_us(r.triggered_at)) / 3.6e9 > 24
