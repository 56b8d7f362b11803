-- Runs by attempts within the retry budget and whether one succeeded.
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
per_run AS (
    SELECT run_id,
           count(*) FILTER (WHERE try_number BETWEEN 1 AND 4) AS tries,
           coalesce(bool_or(try_number BETWEEN 1 AND 4 AND http_status = 200), false) AS succeeded
    FROM a GROUP BY run_id
)
SELECT tries, succeeded, count(*) AS runs FROM per_run GROUP BY tries, succeeded
