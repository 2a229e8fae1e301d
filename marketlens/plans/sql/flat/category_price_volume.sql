-- Revenue, items, mean price and orders per category.
SELECT product_category_english, SUM(total_item_value) AS revenue, COUNT(*) AS items_sold, AVG(price) AS avg_item_price, COUNT(DISTINCT order_id) AS orders
FROM flat GROUP BY 1
