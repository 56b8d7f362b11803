-- Landed rows with delivery copies removed.
SELECT DISTINCT run_id, position, product_id, title, price_raw, category, category_type, description, image_url, landed_at
FROM feed_products
