-- Exact and trimmed-only matches per listed name of each landing.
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
names AS (SELECT DISTINCT run_id, landed_at, tname AS category FROM ruled WHERE truthy)
SELECT n.run_id, n.landed_at, n.category,
       count(r.position) FILTER (WHERE r.category_type = 'string' AND r.category = n.category) AS matched,
       count(r.position) FILTER (WHERE NOT (r.category_type = 'string' AND r.category = n.category)) AS trimmed_only,
       count(r.position) FILTER (WHERE r.category_type = 'string' AND r.category = n.category) = 0 AS without_products
FROM names n
LEFT JOIN ruled r ON r.run_id = n.run_id AND r.landed_at = n.landed_at AND r.tname = n.category
GROUP BY n.run_id, n.landed_at, n.category
