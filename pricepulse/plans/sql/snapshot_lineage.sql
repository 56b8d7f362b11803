-- Each snapshot row with its run's type and logical date and its source's code.
SELECT s.metric_date, s.category, s.run_id, r.run_type, r.logical_date, f.source_code,
       CASE WHEN r.logical_date IS NOT NULL THEN r.logical_date = s.metric_date END AS date_matches
FROM price_snapshot s
LEFT JOIN fetch_runs r ON s.run_id = r.run_id
LEFT JOIN feed_sources f ON r.source_id = f.source_id
