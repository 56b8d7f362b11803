-- One row per attempt id; rows sharing an id are copies.
SELECT DISTINCT attempt_id, run_id, try_number, started_at, elapsed_ms, http_status, error, response_bytes
FROM fetch_attempts
