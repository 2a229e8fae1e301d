-- Revenue and orders per macro-region.
SELECT customer_region, SUM(total_item_value) AS revenue, COUNT(DISTINCT order_id) AS orders FROM flat GROUP BY 1
