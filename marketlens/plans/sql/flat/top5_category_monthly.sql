-- Monthly revenue of the five categories with the most revenue.
WITH best AS (SELECT product_category_english FROM flat GROUP BY 1 ORDER BY SUM(total_item_value) DESC, 1 LIMIT 5)
SELECT order_month_label, product_category_english, SUM(total_item_value) AS revenue FROM flat SEMI JOIN best USING (product_category_english) GROUP BY ALL
