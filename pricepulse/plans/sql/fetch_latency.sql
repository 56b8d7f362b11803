-- Seconds from trigger to first successful attempt and to the first landing of each run.
WITH ok AS (SELECT run_id, min(started_at) AS t FROM (SELECT DISTINCT * FROM fetch_attempts)
            WHERE http_status = 200 GROUP BY run_id),
landings AS (
    SELECT run_id, min(t) AS t FROM (
        SELECT run_id, landed_at AS t FROM feed_products
        UNION ALL SELECT run_id, fetched_at FROM feed_payloads) GROUP BY run_id
)
SELECT r.run_id, r.source_id,
       epoch_us(ok.t) / 1e6 - epoch_us(r.triggered_at) / 1e6 AS fetch_seconds,
       epoch_us(l.t) / 1e6 - epoch_us(r.triggered_at) / 1e6 AS landing_seconds
FROM fetch_runs r LEFT JOIN ok USING (run_id) LEFT JOIN landings l USING (run_id)
