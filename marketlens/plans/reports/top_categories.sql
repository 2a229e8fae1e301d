-- The 20 categories with the most revenue from valid orders.
SELECT COALESCE(product_category_name_english, product_category_name, 'Unknown') AS category,
       COUNT(DISTINCT order_id) AS total_orders,
       CAST(SUM(item_revenue(price, freight_value)) AS DOUBLE) AS total_revenue,
       CAST(ROUND(AVG(exact_money(price)), 2) AS DOUBLE) AS avg_item_price
FROM all_lines
JOIN products USING (product_id)
LEFT JOIN category_names USING (product_category_name)
WHERE is_sale(order_status)
GROUP BY category
ORDER BY total_revenue DESC NULLS LAST, category
LIMIT 20
