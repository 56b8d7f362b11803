-- First and last published date, distinct dates and history rows per category.
SELECT category,
       min(metric_date) AS first_date, max(metric_date) AS last_date,
       count(DISTINCT metric_date) AS dates, count(*) AS publishes
FROM price_history
GROUP BY category
