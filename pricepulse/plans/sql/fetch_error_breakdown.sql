-- Failed attempts per UTC day and error class with their share of the day.
WITH a AS (SELECT DISTINCT *, CAST(timezone('UTC', started_at) AS DATE) AS day FROM fetch_attempts),
days AS (SELECT day, count(*) AS total FROM a GROUP BY day)
SELECT a.day,
       CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status = 0 THEN 'bad_payload'
            ELSE CAST(http_status AS VARCHAR) END AS error_class,
       count(*) AS failures,
       count(*) / any_value(d.total) AS share
FROM a JOIN days d USING (day)
WHERE http_status IS DISTINCT FROM 200
GROUP BY a.day, error_class
