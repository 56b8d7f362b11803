-- with: _flat_catalog
-- Product ids added, dropped and kept between consecutive valid landings of a source.
, chain AS (
    SELECT r.source_id, v.run_id, v.landed_at,
           lag(v.run_id) OVER w AS prev_run_id, lag(v.landed_at) OVER w AS prev_landed_at
    FROM verdicts v JOIN fetch_runs r ON r.run_id = v.run_id
    WHERE v.error IS NULL
    WINDOW w AS (PARTITION BY r.source_id ORDER BY v.landed_at, v.run_id)
),
ids AS (SELECT DISTINCT run_id, landed_at, product_id FROM ruled WHERE product_id IS NOT NULL)
SELECT c.source_id, c.run_id, c.landed_at,
       (SELECT count(*) FROM ids i WHERE i.run_id = c.run_id AND i.landed_at = c.landed_at
            AND i.product_id NOT IN (SELECT p.product_id FROM ids p
                                     WHERE p.run_id = c.prev_run_id AND p.landed_at = c.prev_landed_at)) AS added,
       (SELECT count(*) FROM ids p WHERE p.run_id = c.prev_run_id AND p.landed_at = c.prev_landed_at
            AND p.product_id NOT IN (SELECT i.product_id FROM ids i
                                     WHERE i.run_id = c.run_id AND i.landed_at = c.landed_at)) AS dropped,
       (SELECT count(*) FROM ids i WHERE i.run_id = c.run_id AND i.landed_at = c.landed_at
            AND i.product_id IN (SELECT p.product_id FROM ids p
                                 WHERE p.run_id = c.prev_run_id AND p.landed_at = c.prev_landed_at)) AS kept
FROM chain c
WHERE c.prev_run_id IS NOT NULL
