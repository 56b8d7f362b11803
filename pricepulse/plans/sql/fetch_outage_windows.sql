-- Maximal runs of consecutive failed runs per source.
WITH ok AS (SELECT DISTINCT run_id FROM fetch_attempts WHERE http_status = 200),
marked AS (
    SELECT r.source_id, r.run_id, r.triggered_at, ok.run_id IS NULL AS failed,
           row_number() OVER (PARTITION BY r.source_id ORDER BY r.triggered_at, r.run_id) AS n
    FROM fetch_runs r LEFT JOIN ok USING (run_id)
),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY source_id, failed ORDER BY n) AS grp FROM marked
),
outages AS (
    SELECT source_id, grp, min(triggered_at) AS first_run_at, max(triggered_at) AS last_run_at,
           count(*) AS failed_runs, max(n) AS last_n
    FROM islands WHERE failed GROUP BY source_id, grp
)
SELECT o.source_id, o.first_run_at, o.last_run_at, o.failed_runs, m.triggered_at AS recovered_at
FROM outages o LEFT JOIN marked m ON m.source_id = o.source_id AND m.n = o.last_n + 1
