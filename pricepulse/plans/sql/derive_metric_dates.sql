-- Metric date from trigger time and source time zone against the stored logical date.
SELECT r.run_id, r.run_type, r.logical_date,
       CASE WHEN r.run_type = 'scheduled'
            THEN CAST(timezone(s.timezone, r.triggered_at) - INTERVAL 6 HOUR AS DATE) - 1
            ELSE CAST(timezone('UTC', r.triggered_at) AS DATE) END AS derived_date,
       coalesce(CASE WHEN r.run_type = 'scheduled'
            THEN CAST(timezone(s.timezone, r.triggered_at) - INTERVAL 6 HOUR AS DATE) - 1
            ELSE CAST(timezone('UTC', r.triggered_at) AS DATE) END = r.logical_date, false) AS agrees
FROM fetch_runs r LEFT JOIN feed_sources s USING (source_id)
