-- Mean review score of the 20 categories with the most orders.
SELECT product_category_english, COUNT(DISTINCT order_id) AS orders, AVG(review_score) AS avg_review_score FROM flat GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
