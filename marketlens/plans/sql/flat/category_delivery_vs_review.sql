-- Mean delivery days and review score, and revenue, per category.
SELECT product_category_english, AVG(delivery_days) AS avg_delivery_days, AVG(review_score) AS avg_review_score, SUM(total_item_value) AS revenue FROM flat GROUP BY 1
