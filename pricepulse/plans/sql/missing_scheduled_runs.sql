-- Days from 2026-06-01 (or a source's local start day) to 2026-07-30 without a scheduled run.
WITH expected AS (
    SELECT s.source_id, s.source_code, CAST(d AS DATE) AS missing_date
    FROM feed_sources s,
         generate_series(greatest(DATE '2026-06-01', CAST(timezone(s.timezone, s.added_at) AS DATE)),
                         DATE '2026-07-30', INTERVAL 1 DAY) AS g(d)
    WHERE s.active
)
SELECT e.* FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM fetch_runs r WHERE r.source_id = e.source_id
                  AND r.run_type = 'scheduled' AND r.logical_date = e.missing_date)
