-- Latest landing at or before 2026-07-31 12:00 UTC per source and its age.
WITH landings AS (
    SELECT run_id, landed_at AS t FROM feed_products UNION SELECT run_id, fetched_at FROM feed_payloads
),
latest AS (
    SELECT r.source_id, arg_max(l.t, (l.t, r.run_id)) AS last_landing_at,
           arg_max(r.logical_date, (l.t, r.run_id)) AS last_logical_date
    FROM landings l JOIN fetch_runs r USING (run_id)
    WHERE l.t <= TIMESTAMPTZ '2026-07-31 12:00:00+00'
    GROUP BY r.source_id
)
SELECT s.source_id, s.active, l.last_landing_at, l.last_logical_date,
       (epoch_us(TIMESTAMPTZ '2026-07-31 12:00:00+00') - epoch_us(l.last_landing_at)) / 3.6e9 AS age_hours,
       s.active AND coalesce((epoch_us(TIMESTAMPTZ '2026-07-31 12:00:00+00') - epoch_us(l.last_landing_at)) / 3.6e9 > 36, true) AS stale
FROM feed_sources s LEFT JOIN latest l USING (source_id)
