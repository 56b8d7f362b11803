-- Shared steps over flattened landings: cleaned rows, parsed prices, product
-- rules, per-landing verdicts (error null when valid) and the matched products
-- of valid landings with exact prices, and their per-category metrics
-- (mean rounded half-up once from prices in 10^-12 units).  Statements that start with
-- '-- with: _flat_catalog' continue these CTEs.
WITH products AS (
    SELECT DISTINCT run_id, landed_at, position, product_id, title, price_raw, category, category_type
    FROM feed_products
),
priced AS (
    SELECT *,
        trim(price_raw, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS price_text,
        replace(trim(price_raw, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '_', '') AS price_clean,
        trim(category, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS tname
    FROM products
),
statused AS (
    SELECT *,
        CASE
            WHEN price_raw IS NULL OR price_raw = '' THEN 'missing'
            WHEN NOT regexp_matches(price_text, '^[+-]?(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9](?:_?[0-9])*)?$') THEN 'non_numeric'
            WHEN try_cast(price_clean AS DOUBLE) < 0 THEN 'negative'
            WHEN try_cast(price_clean AS DECIMAL(38,12)) IS NULL
                 OR round(try_cast(price_clean AS DECIMAL(38,12)), 2) >= 10000000000 THEN 'out_of_range'
            ELSE 'ok'
        END AS status,
        list_filter([
            CASE WHEN product_id IS NULL OR product_id = '' THEN 'product_id' END,
            CASE WHEN title IS NULL OR title = '' THEN 'title' END,
            CASE WHEN price_raw IS NULL OR price_raw = '' THEN 'price_raw' END,
            CASE WHEN category IS NULL OR category = '' OR category_type = 'null' THEN 'category' END
        ], lambda x: x IS NOT NULL) AS missing
    FROM priced
),
ruled AS (
    SELECT *,
        CASE
            WHEN len(missing) > 0 THEN 'missing_fields'
            WHEN status = 'non_numeric' THEN 'non_numeric_price'
            WHEN status = 'negative' THEN 'negative_price'
            WHEN status = 'out_of_range' THEN 'price_out_of_range'
        END AS rule,
        CASE WHEN status = 'ok' THEN try_cast(price_clean AS DECIMAL(38,12))::DECIMAL(22,12) END AS price,
        NOT (category IS NULL OR category = '' OR category_type = 'null'
             OR (category_type = 'number' AND try_cast(category AS DOUBLE) = 0)) AS truthy
    FROM statused
),
landing AS (
    SELECT run_id, landed_at, count(*) AS product_count,
           count(DISTINCT tname) AS category_count
    FROM ruled GROUP BY run_id, landed_at
),
first_bad AS (
    SELECT run_id, landed_at, min(position) AS error_position, arg_min(rule, position) AS rule
    FROM ruled WHERE rule IS NOT NULL GROUP BY run_id, landed_at
),
names AS (
    SELECT DISTINCT run_id, landed_at, tname AS category FROM ruled WHERE truthy
),
audit AS (
    SELECT n.run_id, n.landed_at, n.category,
           count(r.position) FILTER (WHERE r.category_type = 'string' AND r.category = n.category) AS matched
    FROM names n
    LEFT JOIN ruled r ON r.run_id = n.run_id AND r.landed_at = n.landed_at AND r.category = n.category
    GROUP BY n.run_id, n.landed_at, n.category
),
name_checks AS (
    SELECT run_id, landed_at,
           min(category) FILTER (WHERE matched = 0) AS without_name,
           min(category) FILTER (WHERE matched > 0 AND length(category) > 120) AS long_name
    FROM audit GROUP BY run_id, landed_at
),
verdicts AS (
    SELECT l.run_id, l.landed_at,
        CASE
            WHEN l.product_count = 0 THEN 'empty_batch'
            WHEN b.rule IS NOT NULL THEN b.rule
            WHEN c.run_id IS NULL THEN 'no_categories'
            WHEN c.without_name IS NOT NULL THEN 'category_without_products'
            WHEN c.long_name IS NOT NULL THEN 'category_too_long'
        END AS error,
        b.error_position, c.without_name, c.long_name, l.product_count, l.category_count
    FROM landing l
    LEFT JOIN first_bad b USING (run_id, landed_at)
    LEFT JOIN name_checks c USING (run_id, landed_at)
),
matched AS (
    SELECT r.run_id, r.landed_at, r.position, r.product_id, r.category,
           (r.price * 1000000000000)::HUGEINT AS units, r.price
    FROM ruled r
    JOIN verdicts v ON v.run_id = r.run_id AND v.landed_at = r.landed_at AND v.error IS NULL
    WHERE r.category_type = 'string' AND r.category = r.tname
),
metrics AS (
    SELECT run_id, landed_at, category,
           (((2 * sum(units) + count(*) * 10000000000) // (2 * count(*) * 10000000000))::DECIMAL(18,0) / 100)::DECIMAL(12,2) AS avg_price,
           min(price)::DECIMAL(12,2) AS min_price,
           max(price)::DECIMAL(12,2) AS max_price,
           count(*) AS product_count
    FROM matched
    GROUP BY run_id, landed_at, category
)
