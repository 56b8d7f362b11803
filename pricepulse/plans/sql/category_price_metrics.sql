-- with: _flat_catalog
-- Exact per-category price metrics of valid landings.
SELECT * FROM metrics
