-- Size statistics of distinct landed bodies per endpoint.  Like payload_checks,
-- this holds for tables without duplicate object keys.
WITH bodies AS (
    SELECT DISTINCT run_id, source_endpoint, fetched_at, body FROM feed_payloads
),
arrays AS (
    SELECT run_id, fetched_at, json_array_length(body) AS n
    FROM bodies
    WHERE json_valid(body) AND json_type(body) = 'ARRAY'
)
SELECT b.source_endpoint, count(*) AS landings,
       avg(strlen(b.body)) AS bytes_avg, max(strlen(b.body)) AS bytes_max,
       avg(a.n) AS elements_avg,
       count(*) FILTER (WHERE NOT json_valid(b.body)) AS unparsable
FROM bodies b
LEFT JOIN arrays a ON a.run_id = b.run_id AND a.fetched_at = b.fetched_at
GROUP BY b.source_endpoint
