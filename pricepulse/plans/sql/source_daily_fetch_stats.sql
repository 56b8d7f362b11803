-- Per source and logical date: runs, distinct attempts and failures, distinct
-- landings, and landed products (product rows, or elements of JSON array bodies).
WITH attempts AS (
    SELECT run_id, count(*) AS attempts,
           count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed_attempts
    FROM (SELECT DISTINCT * FROM fetch_attempts)
    GROUP BY run_id
),
flat AS (
    SELECT run_id, count(DISTINCT landed_at) AS landings, count(*) AS products
    FROM (SELECT DISTINCT run_id, landed_at, position FROM feed_products)
    GROUP BY run_id
),
bodies AS (
    SELECT run_id, count(*) AS landings,
           sum(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END) AS products
    FROM (SELECT DISTINCT run_id, fetched_at, body FROM feed_payloads)
    GROUP BY run_id
),
landed AS (
    SELECT run_id, sum(landings) AS landings, sum(products) AS products
    FROM (SELECT * FROM flat UNION ALL SELECT * FROM bodies)
    GROUP BY run_id
)
SELECT r.source_id, r.logical_date, count(*) AS runs,
       coalesce(sum(a.attempts), 0) AS attempts, coalesce(sum(a.failed_attempts), 0) AS failed_attempts,
       coalesce(sum(l.landings), 0) AS landings, coalesce(sum(l.products), 0) AS products
FROM fetch_runs r
LEFT JOIN attempts a ON a.run_id = r.run_id
LEFT JOIN landed l ON l.run_id = r.run_id
GROUP BY r.source_id, r.logical_date
