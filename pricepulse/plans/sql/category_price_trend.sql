-- Trailing seven-day mean of each category's newest published mean price.
WITH newest AS (
    SELECT * FROM price_history
    QUALIFY row_number() OVER (PARTITION BY metric_date, category
                               ORDER BY inserted_at DESC, history_id DESC) = 1
)
SELECT category, metric_date, avg_price,
       avg(CAST(avg_price AS DOUBLE)) OVER w AS avg_7d,
       CAST(count(*) OVER w AS INTEGER) AS days_present
FROM newest
WINDOW w AS (PARTITION BY category ORDER BY metric_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
