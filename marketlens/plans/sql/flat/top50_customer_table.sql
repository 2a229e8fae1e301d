-- The 50 high-value customer ids with the most revenue.
SELECT customer_id, MAX(rfm_segment) AS rfm_segment, SUM(total_item_value) AS revenue, AVG(delivery_days) AS avg_delivery_days, AVG(review_score) AS avg_review_score
FROM flat WHERE is_high_value_customer = 1 GROUP BY 1
ORDER BY SUM(CAST(total_item_value AS DECIMAL(18, 2))) DESC NULLS LAST, customer_id LIMIT 50
