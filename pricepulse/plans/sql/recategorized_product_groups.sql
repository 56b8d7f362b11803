-- Connected components of trimmed category names linked by a product
-- (source_id of its run, product_id) that carried both; rows of runs missing
-- from fetch_runs have no source and link nothing.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT r.source_id, p.product_id,
           trim(p.category, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS name
    FROM feed_products p LEFT JOIN fetch_runs r ON r.run_id = p.run_id
    WHERE p.product_id IS NOT NULL AND p.category IS NOT NULL
),
links AS (
    SELECT DISTINCT a.name AS a, b.name AS b
    FROM pairs a JOIN pairs b
      ON a.source_id = b.source_id AND a.product_id = b.product_id AND a.name <> b.name
),
reach(name, other) AS (
    SELECT DISTINCT a, a FROM links
    UNION
    SELECT r.name, l.b FROM reach r JOIN links l ON l.a = r.other
),
groups AS (SELECT name, min(other) AS group_name FROM reach GROUP BY name)
SELECT name AS category, group_name, count(*) OVER (PARTITION BY group_name) AS group_size
FROM groups
