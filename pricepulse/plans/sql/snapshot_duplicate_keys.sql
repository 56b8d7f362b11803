-- Snapshot keys stored more than once.
SELECT metric_date, category, count(*) AS total
FROM price_snapshot
GROUP BY metric_date, category
HAVING count(*) > 1
